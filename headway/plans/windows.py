"""Jobs assigning and listing five-minute windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import realtime, windows
from headway.plans.common import landed, newest_feed_time, trip_rows


def assign_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed trip row with its five-minute window and partition key."""
    return windows.assign_windows(realtime.flatten_trips(landed(spark, tables)))


def window_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """Every window from the calendar start to the newest row, with stored trip rows in each."""
    return windows.window_calendar(trip_rows(spark, tables, keep=[]), newest=newest_feed_time(spark, tables))
