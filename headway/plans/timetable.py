"""Jobs on the timetable: what really ran, journeys, changes and positions over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.time import SERVICE_DATE, clock_seconds
from headway.operators import correction, incidents, journeys, timetable, trends, visits
from headway.plans.common import feed_rows, shared_folder
from headway.sinks import history
from headway.sources.tables import read_table


def _calls(spark: SparkSession, tables: str) -> DataFrame:
    return timetable.actual_stop_times(feed_rows(spark, tables), read_table(spark, tables, "stops"))


def actual_stop_times(spark: SparkSession, tables: str) -> DataFrame:
    """Store the timetable that trains really ran, by service date, and read it back."""
    root = shared_folder(spark, "actual-stop-times")
    history.store_actual_stop_times(feed_rows(spark, tables), read_table(spark, tables, "stops"), root)
    return history.stored_stop_times(spark, root)


def segment_speeds(spark: SparkSession, tables: str) -> DataFrame:
    """How fast trains really ran between successive stops, along the shape of their route."""
    trips, stops, shapes = (read_table(spark, tables, name) for name in ("trips", "stops", "shapes"))
    return timetable.segment_speeds(_calls(spark, tables), trips, stops, shapes)


def train_map(spark: SparkSession, tables: str) -> DataFrame:
    """Where every train was on the map, minute by minute, with the name of its next stop."""
    trips, stops, shapes = (read_table(spark, tables, name) for name in ("trips", "stops", "shapes"))
    return timetable.train_map(_calls(spark, tables), trips, stops, shapes)


def journey_times(spark: SparkSession, tables: str) -> DataFrame:
    """How long riders must allow between two stations on one train, waiting included, by hour."""
    return journeys.journey_times(_calls(spark, tables), read_table(spark, tables, "stops"))


def delay_incidents(spark: SparkSession, tables: str, gap: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Disruptions per route: where and when delay alerts began, how long they lasted and how far they spread."""
    return incidents.delay_incidents(feed_rows(spark, tables), read_table(spark, tables, "stops"), gap)


def service_scorecard(
    spark: SparkSession, tables: str, service_date: dt.date | str = SERVICE_DATE, allowance: dt.timedelta = dt.timedelta(minutes=5)
) -> DataFrame:
    """Per route and hour: scheduled trips, those that ran and those on time at their terminal."""
    trips, stop_times = read_table(spark, tables, "trips"), read_table(spark, tables, "stop_times")
    return timetable.service_scorecard(feed_rows(spark, tables), _calls(spark, tables), trips, stop_times, service_date, allowance)


def earliest_arrivals(spark: SparkSession, tables: str, depart_at: str = "08:00:00", origin: str | None = None, service: str = "Weekday") -> DataFrame:
    """Earliest arrival at every station from ``origin`` (default: the least station) at ``depart_at``."""
    stop_times, trips, stops = (read_table(spark, tables, name) for name in ("stop_times", "trips", "stops"))
    seconds = spark.range(1).select(clock_seconds(F.lit(depart_at))).first()[0]
    calls = journeys.timetable_calls(stop_times, trips, stops, service)
    return journeys.earliest_arrivals(calls, read_table(spark, tables, "transfers"), seconds, origin)


def transfer_walk_times(spark: SparkSession, tables: str) -> DataFrame:
    """Observed time from a train's stop to the next departure of each other route at the station."""
    return visits.transfer_walk_times(feed_rows(spark, tables), read_table(spark, tables, "stops"))


def service_trend_features(spark: SparkSession, tables: str, horizon: dt.timedelta = dt.timedelta(minutes=15)) -> DataFrame:
    """Delay alerts per snapshot and service, their recent trend and the alerts that follow."""
    return trends.service_trend_features(feed_rows(spark, tables), horizon)


def arrival_correction_model(spark: SparkSession, tables: str, since: dt.datetime | str = "2026-01-05 10:00") -> DataFrame:
    """Arrival predictions from ``since`` on, corrected by how far earlier ones missed."""
    return correction.corrected_arrivals(feed_rows(spark, tables), read_table(spark, tables, "stops"), since)


def train_position_history(spark: SparkSession, tables: str, runs: int = 3) -> DataFrame:
    """Where every train was over time, merged into a stored history.

    Polls are merged in ``runs`` slices of landing time, as a job that runs now and then would.
    """
    root = shared_folder(spark, "positions")
    landed = feed_rows(spark, tables)
    first, last = landed.agg(F.min("received_at"), F.max("received_at")).first()
    if first is not None:
        edges = [first + (last - first) * i / runs for i in range(1, runs)]
        number = sum(((F.col("received_at") >= F.lit(edge)).cast("int") for edge in edges), F.lit(0))
        for i in range(runs):
            history.merge_positions(landed.where(number == i), root)
    return history.position_history(spark, root)
