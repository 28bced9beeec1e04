"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.schemas import DEFAULT_FEEDS, LANDING_SCHEMA


def landing_stream(
    spark: SparkSession,
    landing: str,
    feeds: Iterable[str] | None = DEFAULT_FEEDS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed polls as a stream, with the fixed landing schema.

    The file source records which files each micro-batch took in the query's
    checkpoint, so after a stop the query resumes with the first unprocessed
    file, and a failed batch is replayed with the same files.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(landing)
    if feeds is not None:
        df = df.where(F.col("feed_id").isin(list(feeds)))
    return df

