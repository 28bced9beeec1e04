"""Jobs over the realtime feed table: flattening, staging and where trains are now.

Each job takes a Spark session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import current, realtime, staging
from headway.plans.common import feed_trip_rows, landed, newest_feed_time, trip_rows
from headway.schemas import DEFAULT_FEEDS, RAW_TRIPS_SCHEMA
from headway.sources.tables import read_table, scan_snapshots as scan, table_path


def scan_snapshots(spark: SparkSession, tables: str, feeds=DEFAULT_FEEDS) -> DataFrame:
    """Landed snapshots of the listed feeds with the fixed landing schema."""
    return scan(spark, table_path(tables, "feed_trips"), feeds)


def flatten_trips(spark: SparkSession, tables: str) -> DataFrame:
    """One ``raw_trips`` row per landed trip entity (all feeds, repeats kept)."""
    return realtime.flatten_trips(landed(spark, tables))


def flatten_stop_updates(spark: SparkSession, tables: str) -> DataFrame:
    """One row per stop prediction of every landed trip entity, with its position."""
    return realtime.flatten_stop_updates(landed(spark, tables), with_position=True)


def endpoint_stop_updates(spark: SparkSession, tables: str) -> DataFrame:
    """First and last stop prediction of every landed trip entity, with positions."""
    return realtime.endpoint_stop_updates(landed(spark, tables), with_position=True)


def trip_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Service, direction and stops left per landed trip entity."""
    return realtime.trip_summary(landed(spark, tables))


def conform_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Landed trip entities given the fixed ``raw_trips`` names, order and types."""
    rows = landed(spark, tables).withColumn("num_stops_left", realtime.stops_left())
    return realtime.conform_schema(rows.withColumnRenamed("last_generated", "updated_at"), RAW_TRIPS_SCHEMA)


def underway_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Staged trips: landed rows (all feeds, repeats kept) whose train is underway."""
    return staging.underway_trips(realtime.flatten_trips(landed(spark, tables)))


def latest_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of each route's newest snapshot in the last ten minutes (all feeds, repeats kept)."""
    return current.latest_snapshot(realtime.flatten_trips(landed(spark, tables)))


def current_train_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Where every train of the eight feeds is now, with readable stop names.

    Repeated landings need no de-duplication here: the result is a distinct
    set of rows taken from each route's newest snapshot.
    """
    stops = read_table(spark, tables, "stops")
    return current.current_train_locations(
        feed_trip_rows(spark, tables), stops, as_of=newest_feed_time(spark, tables)
    )


def service_snapshot_features(spark: SparkSession, tables: str) -> DataFrame:
    """Trips listed, underway, alerted and stops left per snapshot and service."""
    keep = ["route_id", "underway", "has_delay_alert", realtime.stops_left().alias("num_stops_left")]
    return current.service_snapshot_features(trip_rows(spark, tables, keep=keep))


def stop_arrival_board(spark: SparkSession, tables: str) -> DataFrame:
    """Next three predicted arrivals at every stop as of the newest snapshots.

    Repeated (trip, stop) candidates collapse to their earliest arrival, so
    repeated landings need no separate de-duplication.
    """
    stops = read_table(spark, tables, "stops")
    return current.stop_arrival_board(feed_trip_rows(spark, tables), stops, as_of=newest_feed_time(spark, tables))


def stations(spark: SparkSession, tables: str) -> DataFrame:
    """Staged stations (stops of location type 1)."""
    return staging.stations(read_table(spark, tables, "stops"))


def platform_station_names(spark: SparkSession, tables: str) -> DataFrame:
    """Readable station name of every platform and entrance."""
    return staging.platform_station_names(read_table(spark, tables, "stops"))


def stop_updates_with_stops(spark: SparkSession, tables: str) -> DataFrame:
    """Endpoint predictions of every landed entity with stop name and type."""
    updates = realtime.endpoint_stop_updates(landed(spark, tables), with_position=False)
    return staging.stop_updates_with_stops(updates, read_table(spark, tables, "stops"))

