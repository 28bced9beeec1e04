"""Windowed ingest: landed snapshots to the stored ``raw_trips`` and ``raw_stop_time_updates``."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.time import WINDOW_ORIGIN, WINDOW_SECONDS, floor_time, ntz, partition_key, to_datetime
from headway.operators.realtime import content_hashes, endpoint_stop_updates, endpoint_updates, to_raw_trips
from headway.schemas import (
    DEFAULT_FEEDS,
    RAW_STOP_TIME_UPDATES_SCHEMA,
    RAW_TRIPS_SCHEMA,
)
from headway.sinks.folders import folder_exists
from headway.sinks.tables import read_partitioned, replace_partitions

RAW_TRIPS = "raw_trips"
RAW_STOP_TIME_UPDATES = "raw_stop_time_updates"


def _aligned(bound: dt.datetime | str | None, width_seconds: int, origin: dt.datetime) -> dt.datetime | None:
    if bound is None:
        return None
    value = to_datetime(bound)
    offset = (value - origin).total_seconds()
    if offset % width_seconds != 0:
        raise ValueError(f"bound {value} is not aligned to {width_seconds}-second windows from {origin}")
    return value


def window_rows(
    landed: DataFrame,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
    feeds: Iterable[str] | None = DEFAULT_FEEDS,
    width_seconds: int = WINDOW_SECONDS,
    origin: dt.datetime | str = WINDOW_ORIGIN,
) -> DataFrame:
    """``raw_trips`` rows of the distinct snapshot contents of the feeds in ``[start, end)``, keyed by window.

    Bounds must be window-aligned. ``stop_time_updates`` holds only the ends of each stop list;
    contents are told apart by hashes taken from the whole of it. The de-duplication combines copies
    map-side before its shuffle, so even a snapshot landed thousands of times
    sends at most one copy per map task. The few rows that a trip has in a window travel as one
    list: they are much alike, so together they take little room here and in later shuffles.
    """
    origin_dt = to_datetime(origin)
    lo = _aligned(start, width_seconds, origin_dt)
    hi = _aligned(end, width_seconds, origin_dt)
    rows = landed
    if feeds is not None:
        rows = rows.where(F.col("feed_id").isin(list(feeds)))
    if lo is not None:
        rows = rows.where(F.col("last_generated") >= ntz(lo))
    if hi is not None:
        rows = rows.where(F.col("last_generated") < ntz(hi))
    key = partition_key(floor_time("updated_at", width_seconds, origin_dt))
    ends = endpoint_updates().alias("stop_time_updates")
    found = to_raw_trips(rows, "last_generated", keep=[ends, *content_hashes()]).withColumn("partition_key", key)
    columns = [c for c in found.columns if c != "partition_key"]
    contents = found.groupBy(F.col("trip_id").alias("_trip"), "partition_key").agg(F.collect_set(F.struct(*columns)).alias("_rows"))
    return contents.select("partition_key", F.inline("_rows")).select(*columns, "partition_key").drop("_content", "_check")


def ingest_windows(
    landed: DataFrame,
    root: str,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
    feeds: Iterable[str] | None = DEFAULT_FEEDS,
) -> DataFrame:
    """``store_windows``, then ``raw_trips`` as stored, with the windows of all runs."""
    store_windows(landed, root, start, end, feeds)
    return read_partitioned(landed.sparkSession, os.path.join(root, RAW_TRIPS), RAW_TRIPS_SCHEMA)


def store_windows(
    landed: DataFrame,
    root: str,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
    feeds: Iterable[str] | None = DEFAULT_FEEDS,
) -> None:
    """Turn landed snapshots into both realtime tables, stored by five-minute window.

    Repeated landings of a snapshot count once. ``raw_trips`` gets one row per
    distinct trip entity; ``raw_stop_time_updates`` the first and last stop
    prediction of each. Both are written with dynamic partition overwrite, so
    only windows present in this run are replaced: rerunning changes nothing
    and other windows are neither read nor listed. The de-duplicated rows feed both writes
    from one persisted scan, which keeps only the ends of each stop list and is
    gathered by window once for both.
    """
    rows = window_rows(landed, start, end, feeds).hint("rebalance", "partition_key").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        trips = rows.drop("stop_time_updates")
        updates = endpoint_stop_updates(
            rows, with_position=False, time_column="updated_at", keep=["partition_key"]
        )
        replace_partitions(trips, os.path.join(root, RAW_TRIPS), gathered=True)
        replace_partitions(updates, os.path.join(root, RAW_STOP_TIME_UPDATES), gathered=True)
        _clear_windows_without_updates(rows, updates, os.path.join(root, RAW_STOP_TIME_UPDATES))
    finally:
        rows.unpersist()


def _clear_windows_without_updates(rows: DataFrame, updates: DataFrame, path: str) -> None:
    """Replace by an empty table what earlier runs stored for windows of this run that now list no stops.

    Dynamic overwrite only replaces partitions that have new rows. Such windows
    are rare: only their keys reach the driver, and only their folders are looked at.
    """
    spark = rows.sparkSession
    silent = rows.select("partition_key").distinct().join(updates.select("partition_key").distinct(), "partition_key", "left_anti")
    for row in silent.collect():
        folder = os.path.join(path, "partition_key=" + row["partition_key"].replace(":", "%3A"))  # as Spark names the folder
        if folder_exists(spark, folder):
            spark.createDataFrame([], RAW_STOP_TIME_UPDATES_SCHEMA).write.mode("overwrite").parquet(folder)


def _window_range(df: DataFrame, start, end) -> DataFrame:
    # Keys are yyyy-MM-dd-HH:mm, so text order is time order and a range on
    # the key prunes whole window folders before any file is opened.
    origin = to_datetime(WINDOW_ORIGIN)
    if start is not None:
        lo = _aligned(start, WINDOW_SECONDS, origin)
        df = df.where(F.col("partition_key") >= lo.strftime("%Y-%m-%d-%H:%M"))
    if end is not None:
        hi = _aligned(end, WINDOW_SECONDS, origin)
        df = df.where(F.col("partition_key") < hi.strftime("%Y-%m-%d-%H:%M"))
    return df


def stored_trips(spark, root: str, start=None, end=None) -> DataFrame:
    """``raw_trips`` as stored under ``root``, limited to windows in ``[start, end)``.

    Rows are already de-duplicated by the ingest, so every trip-row operator
    (features, current locations, lifecycle, visits) can run on them directly;
    the window range prunes folders.
    """
    return _window_range(read_partitioned(spark, os.path.join(root, RAW_TRIPS), RAW_TRIPS_SCHEMA), start, end)


def stored_updates(spark, root: str, start=None, end=None) -> DataFrame:
    """``raw_stop_time_updates`` as stored under ``root``, limited to windows in ``[start, end)``."""
    return _window_range(
        read_partitioned(spark, os.path.join(root, RAW_STOP_TIME_UPDATES), RAW_STOP_TIME_UPDATES_SCHEMA), start, end
    )
