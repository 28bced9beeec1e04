"""Jobs over the GTFS schedule tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import network, schedule, staging
from headway.sources.tables import read_table


def stop_times_matching(spark: SparkSession, tables: str, pattern: str = "_6") -> DataFrame:
    """Scheduled calls whose trip id contains ``pattern`` (literal, unanchored)."""
    return schedule.stop_times_matching(read_table(spark, tables, "stop_times"), pattern)


def with_trip_key(spark: SparkSession, tables: str) -> DataFrame:
    """Scheduled calls with the realtime trip key ``id``."""
    return schedule.with_trip_key(read_table(spark, tables, "stop_times"))


def route_stops(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (route, stop) pairs from scheduled calls."""
    return staging.route_stops(read_table(spark, tables, "stop_times"))


def shape_points_with_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Every shape point with the stations lying exactly on it."""
    return schedule.shape_points_with_stations(read_table(spark, tables, "shapes"), read_table(spark, tables, "stops"))


def shape_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Shape points lying exactly on a station."""
    return schedule.shape_stations(read_table(spark, tables, "shapes"), read_table(spark, tables, "stops"))


def preview(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """First ``n`` scheduled trips by trip id."""
    return schedule.preview(read_table(spark, tables, "trips"), ["trip_id"], n)


def scheduled_service_span(spark: SparkSession, tables: str) -> DataFrame:
    """Scheduled trips and first and last start per route and direction."""
    return schedule.scheduled_service_span(read_table(spark, tables, "trips"), read_table(spark, tables, "stop_times"))


def scheduled_trips_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Trip starts and mean headway per route, direction and clock hour."""
    return schedule.scheduled_trips_per_hour(
        read_table(spark, tables, "trips"), read_table(spark, tables, "stop_times")
    )


def route_stop_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct ordered stop lists per route and direction with trip counts."""
    return schedule.route_stop_patterns(read_table(spark, tables, "trips"), read_table(spark, tables, "stop_times"))


def station_transfer_distance(spark: SparkSession, tables: str, origin: str | None = None) -> DataFrame:
    """Fewest routes boarded from ``origin`` (default: smallest station id) to every station."""
    pairs = network.route_station_pairs(
        staging.route_stops(read_table(spark, tables, "stop_times")), read_table(spark, tables, "stops")
    )
    return network.station_transfer_distance(pairs, origin)
