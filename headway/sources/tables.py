"""Readers for landed realtime snapshots and stored tables."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.schemas import DEFAULT_FEEDS, LANDING_SCHEMA, SNAPSHOT_SCHEMA, TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a Parquet table from ``root``, with its declared schema when it has one.

    Declaring the schema skips inference and makes a type drift in the files
    fail the scan instead of changing column types downstream.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def scan_snapshots(
    spark: SparkSession,
    path: str,
    feeds: Iterable[str] | None = DEFAULT_FEEDS,
    file_format: str = "parquet",
) -> DataFrame:
    """Landed trip entities of the listed feeds, with the fixed landing schema.

    ``feeds`` is matched exactly (case-sensitive); ``None`` keeps every feed and
    an empty list keeps none. Repeated, stale and late landings are all kept.
    The feed filter is pushed into the Parquet scan.
    """
    df = spark.read.schema(LANDING_SCHEMA).format(file_format).load(path)
    if feeds is None:
        return df
    feeds = list(feeds)
    if not feeds:
        return df.where(F.lit(False))
    return df.where(F.col("feed_id").isin(feeds))


def snapshot_entities(snapshots: DataFrame, received_at: str | None = None) -> DataFrame:
    """Flatten nested snapshots (one row per snapshot with a ``trips`` list) to landed entities.

    Output has the landing schema, one row per listed trip; a snapshot with
    no trips gives no rows. ``received_at`` names the column holding the
    landing time, if the snapshots carry one. A narrow ``inline``: no shuffle.
    """
    landed_at = F.col(received_at) if received_at else F.lit(None).cast("timestamp_ntz")
    flat = snapshots.select("feed_id", "last_generated", landed_at.alias("received_at"), F.inline("trips"))
    return flat.select(*LANDING_SCHEMA.fieldNames())


def scan_nested_snapshots(
    spark: SparkSession,
    path: str,
    feeds: Iterable[str] | None = DEFAULT_FEEDS,
    file_format: str = "json",
) -> DataFrame:
    """Read nested snapshot documents (``SNAPSHOT_SCHEMA``) and flatten them to landed entities."""
    df = spark.read.schema(SNAPSHOT_SCHEMA).format(file_format).load(path)
    if feeds is not None:
        df = df.where(F.col("feed_id").isin(list(feeds)))
    return snapshot_entities(df)
