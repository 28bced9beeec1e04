"""Streaming ingest: keep ``raw_trips`` and ``raw_stop_time_updates`` current as polls land."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.functions.time import WINDOW_SECONDS, add_seconds, floor_time, ntz
from headway.schemas import DEFAULT_FEEDS, LANDING_SCHEMA
from headway.sinks.ingest import store_windows
from headway.streaming.common import landing_stream


def rebuild_touched_windows(
    spark: SparkSession,
    landing: str,
    root: str,
    batch: DataFrame,
    feeds: Iterable[str] | None = DEFAULT_FEEDS,
    date_column: str | None = None,
) -> None:
    """Rebuild every window a micro-batch touched from all polls landed so far.

    A window's feeds can land in several micro-batches, and a late poll can
    land an hour after its window, so overwriting a window from one batch alone
    would erase rows from earlier ones. Instead the batch only names the
    windows it touches; those are rebuilt from the whole landing folder (a
    range filter on ``last_generated`` skips unrelated files and row groups)
    and replaced with dynamic partition overwrite. The rebuild is idempotent,
    which makes retried batches and restarts safe without any keyed state.

    When the landing folder is laid out by the date of the snapshot
    (``<date_column>=yyyy-MM-dd`` folders), naming ``date_column`` limits the
    re-read to the date folders of the touched windows: no others are even listed,
    so its cost does not grow with the landing history.
    """
    touched = batch.select(floor_time("last_generated").alias("_ws")).where(F.col("_ws").isNotNull()).distinct()
    bounds = touched.agg(F.min("_ws").alias("lo"), F.max("_ws").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return
    paths = [landing]
    if date_column:  # a window never passes midnight
        days = touched.select(F.col("_ws").cast("date").cast("string").alias("day")).distinct().collect()
        paths = [os.path.join(landing, f"{date_column}={row['day']}") for row in days]
    landed = spark.read.schema(LANDING_SCHEMA).parquet(*paths)
    in_range = landed.where(
        (F.col("last_generated") >= ntz(bounds["lo"]))
        & (F.col("last_generated") < add_seconds(ntz(bounds["hi"]), WINDOW_SECONDS))
    )
    rows = in_range.join(
        touched, floor_time(in_range["last_generated"]) == touched["_ws"], "left_semi"
    )
    store_windows(rows, root, feeds=feeds)


def ingest_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    feeds: Iterable[str] | None = DEFAULT_FEEDS,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    date_column: str | None = None,
) -> StreamingQuery:
    """Start the streaming ingest of ``landing`` into the tables under ``root``.

    With ``processing_time`` (for example ``"5 minutes"``) the query runs
    continuously; without it, it processes everything landed so far and stops
    (``availableNow``). The final tables equal the batch ingest of the same
    polls for any split into micro-batches, arrival order or restart.
    ``date_column`` names the landing folder's date partition column, if any
    (see ``rebuild_touched_windows``).
    """
    stream = landing_stream(spark, landing, feeds, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        rebuild_touched_windows(spark, landing, root, batch, feeds, date_column)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()
