"""Jobs on feed health and per-trip histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import feeds, schedule, trips as trip_ops, visits
from headway.plans.common import feed_rows, feed_trip_rows, landed, trip_rows
from headway.sources.tables import read_table


def distinct_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Every snapshot once with its landings and distinct trips."""
    return feeds.distinct_snapshots(landed(spark, tables))


def feed_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Polls, snapshots, stale polls and longest gap per feed and window."""
    return feeds.feed_freshness(landed(spark, tables))


def late_landings(spark: SparkSession, tables: str, grace_seconds: int = 0) -> DataFrame:
    """Polls that landed after their snapshot's window closed."""
    return feeds.late_landings(landed(spark, tables), grace_seconds)


def duplicate_entities(spark: SparkSession, tables: str) -> DataFrame:
    """Trips listed more than once within one landing of a poll."""
    return feeds.duplicate_entities(landed(spark, tables))


def approx_distinct_trips_per_window(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct trips and rows per feed and window."""
    return feeds.distinct_trips_per_window(landed(spark, tables))


def service_hourly_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Trip rows and trips per feed, route and hour with subtotals."""
    return feeds.service_hourly_rollup(trip_rows(spark, tables, keep_feed=True, keep=["route_id", "trip_id"]))


def unknown_stop_references(spark: SparkSession, tables: str) -> DataFrame:
    """Stop ids referenced by the feeds that no stops row defines."""
    return feeds.unknown_stop_references(landed(spark, tables), read_table(spark, tables, "stops"))


def delay_alert_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Share of trip rows with a delay alert per route and hour."""
    return feeds.delay_alert_rate(trip_rows(spark, tables, keep=["route_id", "has_delay_alert"]))


def trip_lifecycle(spark: SparkSession, tables: str) -> DataFrame:
    """First and last appearance, first underway time and alerts per trip.

    Every measure is a minimum, maximum or distinct count, so repeated
    landings need no de-duplication.
    """
    return trip_ops.trip_lifecycle(feed_trip_rows(spark, tables))


def trip_presence_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions of each trip's appearances separated by gaps over ten minutes."""
    return trip_ops.trip_presence_sessions(feed_rows(spark, tables))


def realtime_trips_not_in_schedule(spark: SparkSession, tables: str) -> DataFrame:
    """Realtime trip ids matching no scheduled trip."""
    return trip_ops.realtime_trips_not_in_schedule(landed(spark, tables), read_table(spark, tables, "trips"))


def trips_without_realtime(spark: SparkSession, tables: str) -> DataFrame:
    """Scheduled trips due while feeds were observed that never appeared."""
    return trip_ops.trips_without_realtime(
        read_table(spark, tables, "trips"), read_table(spark, tables, "stop_times"), feed_rows(spark, tables)
    )


def observed_stop_visits(spark: SparkSession, tables: str) -> DataFrame:
    """When each train was seen stopped at each platform (repeats do not change it)."""
    return visits.observed_stop_visits(feed_trip_rows(spark, tables))


def observed_headways(spark: SparkSession, tables: str) -> DataFrame:
    """Time between consecutive trains seen stopped at the same platform."""
    return visits.observed_headways(visits.observed_stop_visits(feed_trip_rows(spark, tables)))


def segment_travel_times(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile travel time between consecutive stops."""
    return visits.segment_travel_times(visits.observed_stop_visits(feed_trip_rows(spark, tables)))


def dwell_times(spark: SparkSession, tables: str) -> DataFrame:
    """How long trains stood at each platform, per route."""
    return visits.dwell_times(visits.observed_stop_visits(feed_trip_rows(spark, tables), per_run=True))


def route_bunching(spark: SparkSession, tables: str) -> DataFrame:
    """Consecutive trains of one route at a platform less than two minutes apart."""
    return visits.route_bunching(visits.observed_stop_visits(feed_trip_rows(spark, tables), per_run=True))


def _hourly_by_service(spark: SparkSession, tables: str) -> DataFrame:
    """Scheduled headways per service, route, direction and hour."""
    return schedule.scheduled_trips_per_hour(
        read_table(spark, tables, "trips"), read_table(spark, tables, "stop_times"), by=("service_id", "route_id", "direction_id")
    )


def bunching_vs_schedule(spark: SparkSession, tables: str) -> DataFrame:
    """Consecutive trains of a route and direction closer than half the scheduled headway."""
    seen = visits.observed_stop_visits(feed_trip_rows(spark, tables), with_direction=True, per_run=True)
    hourly = _hourly_by_service(spark, tables)
    return visits.bunching_vs_schedule(seen, hourly)


def service_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Consecutive trains of a route and direction more than twice the scheduled headway apart."""
    seen = visits.observed_stop_visits(feed_trip_rows(spark, tables), with_direction=True, per_run=True)
    hourly = _hourly_by_service(spark, tables)
    return visits.service_gaps(seen, hourly)
