"""Shared inputs of the ready-made jobs: each reads a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators.realtime import distinct_trip_rows
from headway.schemas import DEFAULT_FEEDS
from headway.sinks.folders import shared_folder
from headway.sources.tables import read_table

__all__ = ["feed_rows", "feed_trip_rows", "landed", "newest_feed_time", "shared_folder", "trip_rows"]


def landed(spark: SparkSession, tables: str) -> DataFrame:
    """All landed trip entities (``feed_trips``), every feed, repeats kept."""
    return read_table(spark, tables, "feed_trips")


def feed_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Landed trip entities of the eight ingested feeds, repeats kept."""
    return landed(spark, tables).where(F.col("feed_id").isin(list(DEFAULT_FEEDS)))


def feed_trip_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Trip entities of the eight feeds with ``updated_at``, repeated landings not yet collapsed.

    For reports whose every aggregate ignores exact repeats (maxima, minima,
    distinct counts, a final ``distinct``), this gives the same result as
    ``trip_rows`` without the de-duplication shuffle over whole rows.
    """
    return feed_rows(spark, tables).withColumnRenamed("last_generated", "updated_at")


def trip_rows(
    spark: SparkSession, tables: str, keep_feed: bool = False, keep: Sequence[Column | str] | None = None, by: str | None = None
) -> DataFrame:
    """Distinct trip rows of the eight feeds, with their stop lists or only the columns in ``keep``."""
    return distinct_trip_rows(landed(spark, tables), DEFAULT_FEEDS, keep_feed=keep_feed, keep=keep, by=by)


def newest_feed_time(spark: SparkSession, tables: str) -> Column:
    """Largest ``last_generated`` of the eight feeds, as a scalar subquery.

    Read straight from the landed table (one pruned column), so it never waits
    for the de-duplication shuffle.
    """
    return feed_rows(spark, tables).select(F.max("last_generated")).scalar()
