"""Observed stop visits from snapshot positions, and the headways and travel times they imply."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.time import floor_time, run_date, seconds_between
from headway.operators.sequence import with_next, with_previous

DAY_SECONDS = 86400
# Days of the week (0 is Monday) on which each service of the schedule runs.
SERVICE_DAYS = {"Weekday": (0, 1, 2, 3, 4), "Saturday": (5,), "Sunday": (6,)}


def observed_stop_visits(trips: DataFrame, with_direction: bool = False, per_run: bool = False) -> DataFrame:
    """When each train was seen stopped at each platform.

    From trip rows with status ``STOPPED_AT`` at a known location: one row per
    (trip, stop) with the route on the earliest sighting (ties: smallest),
    first and last sighting and the number of distinct snapshots. Both
    aggregation levels combine map-side before their shuffle, so a (trip,
    stop) pair seen in many snapshots is reduced before it moves.
    ``with_direction`` adds the direction on the earliest sighting (ties:
    smallest). Trip ids recur every service day: ``per_run`` keeps the visits of
    different days apart and adds their ``run_date``.
    """
    keys = ["trip_id", "stop_id", *(["run_date"] if per_run else [])]
    day = [run_date().alias("run_date")] if per_run else []
    stopped = trips.where(
        (F.col("location_status") == "STOPPED_AT") & F.col("location").isNotNull()
    ).select("trip_id", F.col("location").alias("stop_id"), "updated_at", "route_id", "direction", *day)
    per_time = stopped.groupBy(*keys, "updated_at").agg(
        F.min("route_id").alias("_route"), F.min("direction").alias("_direction")
    )
    visits = per_time.groupBy(*keys).agg(
        F.min(F.struct("updated_at", "_route", "_direction")).alias("_first"),
        F.min("updated_at").alias("first_seen"),
        F.max("updated_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_snapshots"),
    )
    extra = [F.col("_first._direction").alias("direction")] if with_direction else []
    return visits.select(
        *keys,
        F.col("_first._route").alias("route_id"),
        "first_seen",
        "last_seen",
        "n_snapshots",
        *extra,
    )


def observed_headways(visits: DataFrame, slice_seconds: int = DAY_SECONDS) -> DataFrame:
    """Time between consecutive trains seen stopped at the same platform.

    Visits at a stop are ordered by first sighting, then trip id; each visit
    with a predecessor gives one row. A busy platform may hold a large share
    of all visits, so the ordering runs per (stop, day) with an exact hand-off
    between days (see ``with_previous``) instead of one task per stop.
    """
    bucket = floor_time("first_seen", slice_seconds, "1970-01-01 00:00:00")
    paired = with_previous(
        visits.select("stop_id", "trip_id", "first_seen"),
        by=["stop_id"],
        order=["first_seen", "trip_id"],
        carry=["trip_id", "first_seen"],
        bucket=bucket,
    )
    return paired.where(F.col("prev_first_seen").isNotNull()).select(
        "stop_id",
        "trip_id",
        F.col("prev_trip_id"),
        "first_seen",
        seconds_between(F.col("prev_first_seen"), F.col("first_seen")).alias("headway_seconds"),
    )


def segment_travel_times(visits: DataFrame, accuracy: int = 10000, slice_seconds: int = DAY_SECONDS) -> DataFrame:
    """Approximate median and 90th percentile travel time between consecutive stops.

    Each trip's visits are ordered by first sighting (then stop id); a visit
    and the one before it give ``first_seen - previous last_seen`` from the
    previous stop to this one, under the previous visit's route. The ordering
    runs per trip and day with an exact hand-off (a trip id recurs every
    service day). Percentiles use ``percentile_approx`` with ``accuracy``
    (rank error at most n / accuracy), which aggregates partially, so a busy
    route never gathers its raw values in one task.
    """
    bucket = floor_time("first_seen", slice_seconds, "1970-01-01 00:00:00")
    paired = with_previous(
        visits.select("trip_id", "stop_id", "route_id", "first_seen", "last_seen"),
        by=["trip_id"],
        order=["first_seen", "stop_id"],
        carry=["stop_id", "route_id", "last_seen"],
        bucket=bucket,
    )
    pairs = paired.where(F.col("prev_stop_id").isNotNull() | F.col("prev_last_seen").isNotNull()).select(
        F.col("prev_route_id").alias("route_id"),
        F.col("prev_stop_id").alias("from_stop"),
        F.col("stop_id").alias("to_stop"),
        seconds_between(F.col("prev_last_seen"), F.col("first_seen")).alias("travel_seconds"),
    )
    return pairs.groupBy("route_id", "from_stop", "to_stop").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("travel_seconds", [0.5, 0.9], accuracy).alias("_p"),
    ).select(
        "route_id",
        "from_stop",
        "to_stop",
        "n",
        F.col("_p")[0].cast("long").alias("p50_seconds"),
        F.col("_p")[1].cast("long").alias("p90_seconds"),
    )


def dwell_times(visits: DataFrame) -> DataFrame:
    """How long trains stood at each platform, per route and stop, from visits per run.

    A visit's dwell is its last minus its first ``STOPPED_AT`` sighting (a
    lower bound: polls are tens of seconds apart; one sighting gives 0).
    Output ``route_id, stop_id, n_visits, avg_dwell_seconds,
    max_dwell_seconds``; one partial-then-final aggregation.
    """
    dwell = seconds_between(F.col("first_seen"), F.col("last_seen"))
    return visits.groupBy("route_id", "stop_id").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.avg(dwell).alias("avg_dwell_seconds"),
        F.max(dwell).alias("max_dwell_seconds"),
    )


def route_bunching(visits: DataFrame, threshold_seconds: int = 120, slice_seconds: int = DAY_SECONDS) -> DataFrame:
    """Consecutive trains of one route seen stopped at a platform less than a threshold apart.

    Visits per run of the same route at the same platform are ordered by first
    sighting, then trip id; a visit whose predecessor arrived fewer than
    ``threshold_seconds`` earlier is a bunching event. The ordering runs per
    (platform, route, day) with an exact hand-off between days.
    Output ``stop_id, route_id, trip_id, prev_trip_id, first_seen,
    headway_seconds``.
    """
    bucket = floor_time("first_seen", slice_seconds, "1970-01-01 00:00:00")
    paired = with_previous(
        visits.select("stop_id", "route_id", "trip_id", "run_date", "first_seen"),
        by=["stop_id", "route_id"],
        order=["first_seen", "trip_id", "run_date"],
        carry=["trip_id", "first_seen"],
        bucket=bucket,
    )
    gap = seconds_between(F.col("prev_first_seen"), F.col("first_seen"))
    return paired.where(F.col("prev_first_seen").isNotNull() & (gap < threshold_seconds)).select(
        "stop_id", "route_id", "trip_id", "prev_trip_id", "first_seen", gap.alias("headway_seconds")
    )


def bunching_vs_schedule(
    visits: DataFrame,
    scheduled_hourly: DataFrame,
    fraction: float = 0.5,
    service_days: Mapping[str, Sequence[int]] = SERVICE_DAYS,
    direction_names: dict[int, str] | None = None,
) -> DataFrame:
    """Consecutive trains of a route and direction at a platform closer than ``fraction`` of the scheduled headway."""
    return _headways_vs_schedule(
        visits, scheduled_hourly, lambda gap, sched: gap < sched * fraction, service_days, direction_names
    )


def service_gaps(
    visits: DataFrame,
    scheduled_hourly: DataFrame,
    factor: float = 2.0,
    service_days: Mapping[str, Sequence[int]] = SERVICE_DAYS,
    direction_names: dict[int, str] | None = None,
) -> DataFrame:
    """Consecutive trains of a route and direction at a platform more than ``factor`` scheduled headways apart.

    The hour is that of the later train, so a gap is judged against the
    service scheduled when the waiting ended.
    """
    return _headways_vs_schedule(
        visits, scheduled_hourly, lambda gap, sched: gap > sched * factor, service_days, direction_names
    )


def _headways_vs_schedule(
    visits: DataFrame,
    scheduled_hourly: DataFrame,
    keep,
    service_days: Mapping[str, Sequence[int]] = SERVICE_DAYS,
    direction_names: dict[int, str] | None = None,
    slice_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Consecutive visits of a route and direction at a platform, kept by ``keep(headway, scheduled)``.

    ``visits`` are stop visits per run with direction; ``scheduled_hourly`` is
    ``schedule.scheduled_trips_per_hour`` by ``service_id``, ``route_id`` and
    ``direction_id``. The later train's run decides what it is judged by: the
    services that ``service_days`` names for its weekday, and the clock hour
    counted from midnight of its date (24 and above after midnight)
    (``direction_names`` maps ``direction_id`` to the realtime direction,
    default 0 = N, 1 = S); visits in hours without scheduled starts are not
    judged. Ordering runs per (platform, route, direction, day) with an exact
    hand-off. Output ``stop_id, route_id, direction, trip_id, prev_trip_id,
    first_seen, headway_seconds, scheduled_headway_seconds``.
    """
    names = direction_names or {0: "N", 1: "S"}
    mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    weekdays = F.create_map(*[x for k, v in service_days.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    headways = scheduled_hourly.select(
        F.explode(weekdays[F.col("service_id")]).alias("_weekday"),
        F.col("route_id").alias("_route"),
        mapping[F.col("direction_id")].alias("_direction"),
        F.col("hour").alias("_hour"),
        F.col("mean_headway_seconds").alias("scheduled_headway_seconds"),
    )
    bucket = floor_time("first_seen", slice_seconds, "1970-01-01 00:00:00")
    paired = with_previous(
        visits.select("stop_id", "route_id", "direction", "trip_id", "run_date", "first_seen"),
        by=["stop_id", "route_id", "direction"],
        order=["first_seen", "trip_id", "run_date"],
        carry=["trip_id", "first_seen"],
        bucket=bucket,
    ).where(F.col("prev_first_seen").isNotNull())
    midnight = F.col("run_date").cast("timestamp_ntz")
    hour = F.floor(seconds_between(midnight, F.col("first_seen")) / 3600).cast("int")
    gap = seconds_between(F.col("prev_first_seen"), F.col("first_seen"))
    judged = paired.withColumn("_visit_hour", hour).withColumn("headway_seconds", gap)
    joined = judged.join(
        headways,
        (judged["route_id"] == headways["_route"])
        & (judged["direction"] == headways["_direction"])
        & (judged["_visit_hour"] == headways["_hour"])
        & (F.weekday(judged["run_date"]) == headways["_weekday"]),
    )
    return joined.where(keep(F.col("headway_seconds"), F.col("scheduled_headway_seconds"))).select(
        "stop_id",
        "route_id",
        "direction",
        "trip_id",
        "prev_trip_id",
        "first_seen",
        "headway_seconds",
        "scheduled_headway_seconds",
    )


def transfer_walk_times(landed: DataFrame, stops: DataFrame) -> DataFrame:
    """Time from one train's stop at a station to a connecting route's next departure there.

    A visit is a run seen stopped at a platform, from its first to its last sighting.
    Output per station and pair of different routes: ``n_transfers`` (visits with a later
    departure of the other route on any platform), ``min_seconds`` and
    ``median_seconds``. Repeated landings change nothing.
    """
    stopped = landed.where((F.col("location_status") == "STOPPED_AT") & F.col("location").isNotNull() & F.col("route_id").isNotNull())
    visits = stopped.groupBy("route_id", "start_date", "trip_id", "location").agg(
        F.min("last_generated").alias("arrives"), F.max("last_generated").alias("departs")
    )
    parents = stops.select(F.col("stop_id").alias("location"), "parent_station")
    visits = visits.join(parents, "location", "left").withColumn("station_id", F.coalesce("parent_station", "location"))
    departures = visits.select("station_id", F.col("route_id").alias("to_route"), F.col("departs").alias("at")).distinct()
    routes = departures.select("station_id", "to_route").distinct()
    waiting = visits.select("station_id", F.col("route_id").alias("from_route"), F.col("arrives").alias("at")).join(routes, "station_id")
    found = with_next(waiting.where("from_route <> to_route"), departures, ["station_id", "to_route"], "at").where("next IS NOT NULL")
    found = found.withColumn("seconds", seconds_between("at", "next.at"))
    return found.groupBy("station_id", "from_route", "to_route").agg(
        F.count("*").alias("n_transfers"), F.min("seconds").alias("min_seconds"), F.median("seconds").alias("median_seconds")
    )
