"""Stored results that grow with every run: timetables by service date and a history of positions.

A run never changes files that a reader may have open. It writes the service dates it
touches into a version folder of its own, and readers take each date from the
newest complete version. A run that stops midway leaves an incomplete version that nobody
reads; running it again gives the same result.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.operators.timetable import RUN, actual_stop_times, newest_snapshots
from headway.schemas import ACTUAL_STOP_TIMES_SCHEMA, POSITION_HISTORY_SCHEMA
from headway.sinks.folders import is_complete, named_folders, numbered_folders

_VERSION, _DATE = "version=", "start_date="


def _write_dates(rows: DataFrame, root: str, dates: Iterable[dt.date | None]) -> None:
    """Store ``rows`` as the newest version of the service dates ``dates``, also of those without rows."""
    spark = rows.sparkSession
    version = os.path.join(root, f"{_VERSION}{max(numbered_folders(spark, root, _VERSION), default=0) + 1}")
    # A row without a run marks every date as written; readers leave it out.
    marks = spark.createDataFrame([(day,) for day in dates], "start_date date")
    rows.unionByName(marks, allowMissingColumns=True).hint("rebalance", "start_date").write.partitionBy("start_date").parquet(version)


def read_dates(spark: SparkSession, root: str, schema: T.StructType, dates: Iterable[dt.date | None] | None = None) -> DataFrame:
    """What is stored under ``root`` for the given service dates (all by default), each from its newest complete version."""
    wanted = None if dates is None else {"__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat() for day in dates}
    live: dict[str, str] = {}
    for _, folder in sorted(numbered_folders(spark, root, _VERSION).items(), reverse=True):
        if is_complete(spark, folder):
            for day in named_folders(spark, folder, _DATE):
                live.setdefault(day, os.path.join(folder, _DATE + day))
    paths = [path for day, path in live.items() if wanted is None or day in wanted]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).where("trip_id IS NOT NULL").select(*schema.names)


def _dates(rows: DataFrame) -> list[dt.date | None]:
    return [row["start_date"] for row in rows.select("start_date").distinct().collect()]


def _on_dates(rows: DataFrame, dates: list[dt.date | None]) -> DataFrame:
    known = F.col("start_date").isin([day for day in dates if day is not None])
    return rows.where(known | F.col("start_date").isNull() if None in dates else known)


def store_actual_stop_times(landed: DataFrame, stops: DataFrame, root: str, dates: Iterable[dt.date | None] | None = None) -> None:
    """Rebuild the timetable that trains really ran for the given service dates (by default all in ``landed``).

    Other dates stay as they are.
    """
    days = _dates(landed) if dates is None else list(dates)
    rows = actual_stop_times(_on_dates(landed, days), stops, newest_snapshots(landed))
    _write_dates(rows, root, days)


def stored_stop_times(spark: SparkSession, root: str, dates: Iterable[dt.date | None] | None = None) -> DataFrame:
    """The timetable stored by ``store_actual_stop_times``."""
    return read_dates(spark, root, ACTUAL_STOP_TIMES_SCHEMA, dates)


def _stretches(positions: DataFrame) -> DataFrame:
    """History rows from one ``position`` per run and snapshot ``at``."""
    order = Window.partitionBy(*RUN).orderBy("at")
    before = F.lag(F.struct("position")).over(order)  # the struct tells "no row" from "no position"
    starts = before.isNull() | ~before["position"].eqNullSafe(F.col("position"))
    numbered = positions.withColumn("_starts", starts.cast("int")).withColumn("_number", F.sum("_starts").over(order))
    rows = numbered.groupBy(*RUN, "_number").agg(F.first("position").alias("position"), F.sort_array(F.collect_list("at")).alias("snapshots"))
    rows = rows.withColumn("valid_from", F.col("snapshots")[0])
    next_from = F.lead("valid_from").over(Window.partitionBy(*RUN).orderBy("valid_from"))
    return rows.select(*RUN, "valid_from", next_from.alias("valid_to"), "position.location", "position.location_status", "snapshots")


def merge_positions(landed: DataFrame, root: str) -> None:
    """Add landed polls to the history of positions stored under ``root``.

    A stored row is a stretch of a run's snapshots with one position and lists their times.
    Runs that the polls mention are taken apart into snapshots, joined with the new ones and
    put together again, so a late poll can split or join stretches and a repeated one changes
    nothing: any division of the polls into runs of this job gives the same history. Only
    the service dates of the polls are read and written. One merge may run at a time.
    """
    position = F.struct("location_status", "location").alias("position")
    new = landed.groupBy(*RUN, F.col("last_generated").alias("at")).agg(F.max(position).alias("position"))
    dates = _dates(landed)
    if not dates:
        return
    old = read_dates(landed.sparkSession, root, POSITION_HISTORY_SCHEMA, dates)
    runs = new.select(*(F.col(c).alias(f"_{c}") for c in RUN)).distinct()
    same = F.lit(True)
    for c in RUN:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    known = old.join(runs, same, "left_semi").select(*RUN, F.explode("snapshots").alias("at"), position)
    both = new.unionByName(known).groupBy(*RUN, "at").agg(F.max("position").alias("position"))
    _write_dates(_stretches(both).unionByName(old.join(runs, same, "left_anti")), root, dates)


def position_history(spark: SparkSession, root: str, dates: Iterable[dt.date | None] | None = None) -> DataFrame:
    """The stored history: one row per stretch of snapshots in which a run's position stayed the same."""
    rows = read_dates(spark, root, POSITION_HISTORY_SCHEMA, dates)
    return rows.withColumn("n_snapshots", F.size("snapshots").cast("long")).drop("snapshots")
