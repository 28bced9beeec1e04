"""Where the trains are now: newest snapshot per route, positions, features and arrival boards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.time import add_seconds, ntz
from headway.operators.realtime import stops_left

MAX_AGE = dt.timedelta(minutes=10)


def as_of_time(trips: DataFrame, as_of: dt.datetime | str | Column | None) -> Column:
    """``as_of`` as a column; ``None`` means the newest ``updated_at`` of ``trips``."""
    if as_of is None:
        # A scalar subquery: Spark runs the aggregate as its own small job and
        # inlines the value, so no row of ``trips`` passes through the driver.
        return trips.select(F.max("updated_at")).scalar()
    if isinstance(as_of, Column):
        return as_of
    return ntz(as_of)


def latest_snapshot(
    trips: DataFrame,
    as_of: dt.datetime | str | Column | None = None,
    max_age: dt.timedelta = MAX_AGE,
    by: str = "route_id",
) -> DataFrame:
    """Rows of each route's newest snapshot within ``(as_of - max_age, as_of]``.

    Each route has its own newest time, so feeds generated seconds apart all
    survive; ties are all kept and a null route is one group. A route with no
    row in the range is absent, which drops services that went silent.

    The per-route maximum is a tiny aggregate (one row per route after the
    map-side partial step); the semi-join back is broadcast by adaptive
    execution, so no partition ever holds a whole route.
    """
    upper = as_of_time(trips, as_of)
    lower = add_seconds(upper, -int(max_age.total_seconds()))
    recent = trips.where((F.col("updated_at") > lower) & (F.col("updated_at") <= upper))
    newest = recent.groupBy(by).agg(F.max("updated_at").alias("_newest")).withColumnRenamed(by, "_by")
    return recent.join(
        newest,
        recent[by].eqNullSafe(newest["_by"]) & (recent["updated_at"] == newest["_newest"]),
        "left_semi",
    )


def current_train_locations(
    trips: DataFrame,
    stops: DataFrame,
    as_of: dt.datetime | str | Column | None = None,
    max_age: dt.timedelta = MAX_AGE,
) -> DataFrame:
    """Where every train is now, with the readable name of its stop.

    ``trips`` are de-duplicated trip rows. The newest snapshot is taken per
    route before the underway filter, so a trip that was underway earlier but
    is missing from its route's newest snapshot does not resurface. The stop
    name comes from any stops row with the same id (platform ids included);
    an unknown or null location gives a null name.
    """
    latest = latest_snapshot(trips, as_of, max_age)
    moving = latest.where(F.col("underway").eqNullSafe(True)).select(
        "updated_at", "trip_id", "route_id", "direction", "location", "location_status"
    )
    names = stops.select(F.col("stop_id").alias("_stop_id"), "stop_name")
    return (
        moving.join(names, moving["location"] == names["_stop_id"], "left")
        .select("updated_at", "trip_id", "route_id", "direction", "location", "location_status", "stop_name")
        .distinct()
    )


def service_snapshot_features(trips: DataFrame) -> DataFrame:
    """Per snapshot time and service: trips listed, underway, alerted and stops left.

    ``trips`` are de-duplicated trip rows, either with their stop lists or as
    stored ``raw_trips`` (``num_stops_left``). One partial-then-final
    aggregation; the group (snapshot, route) is bounded by the size of one
    snapshot, so it never skews.
    """
    left = F.col("num_stops_left") if "num_stops_left" in trips.columns else stops_left()
    return trips.groupBy(F.col("updated_at"), F.col("route_id").alias("service")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(F.col("underway").eqNullSafe(True)).alias("n_underway"),
        F.count_if(F.col("has_delay_alert").eqNullSafe(True)).alias("n_delay_alerts"),
        F.coalesce(F.sum(left), F.lit(0)).cast("long").alias("total_stops_left"),
    )


def stop_arrival_board(
    trips: DataFrame,
    stops: DataFrame,
    as_of: dt.datetime | str | Column | None = None,
    max_age: dt.timedelta = MAX_AGE,
    depth: int = 3,
) -> DataFrame:
    """Next ``depth`` predicted arrivals at every stop as of the newest snapshots.

    Candidates are predictions after ``as_of`` in the rows ``latest_snapshot``
    keeps; a (trip, stop) pair listed twice keeps its earlier arrival. Ranking
    is by arrival then trip id. The ``row_number() <= depth`` filter lets Spark
    keep only the top rows per stop before the final sort.
    """
    upper = as_of_time(trips, as_of)
    latest = latest_snapshot(trips, upper, max_age)
    predictions = latest.select(
        "trip_id", "route_id", "direction", F.inline("stop_time_updates")
    ).where(F.col("arrival") > upper)
    candidates = predictions.groupBy("stop_id", "trip_id").agg(
        F.min(F.struct("arrival", "route_id", "direction")).alias("_first")
    ).select("stop_id", "trip_id", "_first.arrival", "_first.route_id", "_first.direction")
    order = Window.partitionBy("stop_id").orderBy("arrival", "trip_id")
    ranked = candidates.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= depth)
    names = stops.select(F.col("stop_id").alias("_stop_id"), "stop_name")
    return ranked.join(names, ranked["stop_id"] == names["_stop_id"], "left").select(
        "stop_id", "rank", "trip_id", "route_id", "direction", "arrival", "stop_name"
    )
