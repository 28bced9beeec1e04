"""Per-trip histories: lifecycle, presence sessions and realtime/schedule reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.ids import after_first_underscore
from headway.functions.time import SERVICE_DATE, add_seconds, floor_time, ntz, to_datetime
from headway.operators.schedule import trip_starts
from headway.operators.sequence import session_spans

PRESENCE_GAP = dt.timedelta(minutes=10)


def newest_route(rows: DataFrame, key: str, time: str, route: str = "route_id") -> DataFrame:
    """Per ``key``: the route on its newest row (ties: the smallest route) and the row count.

    Two partial aggregations: first per (key, time), keeping the smallest
    route at each time, then per key, where the newest time is unique and so
    picks its route deterministically. Output ``key, route_id, n_rows``.
    """
    per_time = rows.groupBy(key, time).agg(F.min(route).alias("_route"), F.count(F.lit(1)).alias("_n"))
    return per_time.groupBy(key).agg(
        F.max(F.struct(time, "_route"))["_route"].alias(route),
        F.sum("_n").cast("long").alias("n_rows"),
    )


def trip_lifecycle(trips: DataFrame) -> DataFrame:
    """Per trip: newest route, first and last appearance, snapshots, first underway time, alerts."""
    per_time = trips.groupBy("trip_id", "updated_at").agg(
        F.min("route_id").alias("_route"),
        F.max(F.col("underway").eqNullSafe(True)).alias("_underway"),
        F.max(F.col("has_delay_alert").eqNullSafe(True)).alias("_alert"),
    )
    return per_time.groupBy("trip_id").agg(
        F.max(F.struct("updated_at", "_route"))["_route"].alias("route_id"),
        F.min("updated_at").alias("first_seen"),
        F.max("updated_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_snapshots"),
        F.min(F.when(F.col("_underway"), F.col("updated_at"))).alias("first_underway"),
        F.coalesce(F.max("_alert"), F.lit(False)).alias("ever_alerted"),
    )


def trip_presence_sessions(landed: DataFrame, gap: dt.timedelta = PRESENCE_GAP) -> DataFrame:
    """Split each trip's appearances into sessions separated by gaps longer than ``gap``.

    Appearances are distinct (trip, snapshot time) pairs. A trip id recurs
    every service day, so its history grows without bound; the session split
    runs per trip and day with an exact hand-off between days
    (``sequence.session_spans``), never gathering a trip's whole history.
    """
    seen = landed.select("trip_id", "last_generated").where(F.col("last_generated").isNotNull()).distinct()
    day = floor_time("last_generated", 86400, "1970-01-01 00:00:00")
    sessions = session_spans(seen, ["trip_id"], "last_generated", int(gap.total_seconds()), day)
    return sessions.select("trip_id", "session_start", "session_end", F.col("n_rows").alias("n_snapshots"))


def schedule_keys(trips: DataFrame) -> DataFrame:
    """Distinct realtime keys of scheduled trips (text after the first underscore)."""
    return trips.select(after_first_underscore("trip_id").alias("trip_key")).where(
        F.col("trip_key").isNotNull()
    ).distinct()


def realtime_trips_not_in_schedule(landed: DataFrame, trips: DataFrame) -> DataFrame:
    """Realtime trip ids that no scheduled trip's key equals exactly."""
    per_trip = newest_route(landed, "trip_id", "last_generated")
    keys = schedule_keys(trips)
    return per_trip.join(keys, per_trip["trip_id"] == keys["trip_key"], "left_anti").select(
        "trip_id", "route_id", "n_rows"
    )


def trips_without_realtime(
    trips: DataFrame,
    stop_times: DataFrame,
    landed: DataFrame,
    service_date: dt.date | str = SERVICE_DATE,
) -> DataFrame:
    """Scheduled trips due to start while feeds were observed that no feed ever listed.

    ``landed`` holds the feeds to compare with. The observed range is taken as
    two scalar subqueries; the realtime ids are reduced to distinct values
    before the anti-join.
    """
    lo = landed.select(F.min("last_generated")).scalar()
    hi = landed.select(F.max("last_generated")).scalar()
    starts = trip_starts(stop_times).select(
        "trip_id", add_seconds(ntz(to_datetime(service_date)), F.col("start_seconds")).alias("scheduled_start")
    )
    scheduled = (
        trips.select("trip_id", "route_id", "direction_id", after_first_underscore("trip_id").alias("trip_key"))
        .where(F.col("trip_key").isNotNull())
        .join(starts, "trip_id")
        .where((F.col("scheduled_start") >= lo) & (F.col("scheduled_start") <= hi))
    )
    seen = landed.select(F.col("trip_id").alias("_rt")).where(F.col("_rt").isNotNull()).distinct()
    return scheduled.join(seen, scheduled["trip_key"] == seen["_rt"], "left_anti").select(
        "trip_id", "route_id", "direction_id", "scheduled_start"
    )
