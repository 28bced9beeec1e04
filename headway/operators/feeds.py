"""Feed health: snapshots, polls, freshness, late and duplicate landings, reference checks.

A *poll* is one landing, a distinct ``(feed_id, last_generated, received_at)``;
a *snapshot* is a distinct ``(feed_id, last_generated)``. Poll and snapshot
tables are tiny next to the trip rows (one row per poll, not per trip), so
every job here first collapses trip rows to polls with a map-side partial
aggregate and does its ordering work on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.time import (
    WINDOW_ORIGIN,
    WINDOW_SECONDS,
    add_seconds,
    floor_time,
    hour_of,
    partition_key,
    seconds_between,
)
from headway.operators.sequence import with_previous

POLL = ["feed_id", "last_generated", "received_at"]


def polls(landed: DataFrame) -> DataFrame:
    """One row per poll with the number of trip rows it landed (``n_rows``)."""
    return landed.groupBy(*POLL).agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_snapshots(landed: DataFrame) -> DataFrame:
    """Every snapshot once, with how many times and when it landed and its distinct trips."""
    per_poll = polls(landed).groupBy("feed_id", "last_generated").agg(
        F.count(F.lit(1)).alias("n_landings"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    trips = (
        landed.where(F.col("trip_id").isNotNull())
        .select("feed_id", "last_generated", "trip_id")
        .distinct()
        .groupBy("feed_id", "last_generated")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )
    return per_poll.join(trips, ["feed_id", "last_generated"], "left").select(
        "feed_id",
        "last_generated",
        "n_landings",
        "first_received",
        "last_received",
        F.coalesce("n_trips", F.lit(0)).cast("long").alias("n_trips"),
    )


def feed_freshness(landed: DataFrame, width_seconds: int = WINDOW_SECONDS, origin=WINDOW_ORIGIN) -> DataFrame:
    """Per feed and window: polls, new snapshots, stale polls and the longest snapshot gap.

    The gap of a snapshot is the time since the feed's previous snapshot and
    counts in the window of the later one. The ordering runs on the snapshot
    table (one row per feed and generation time), sliced per feed and day
    with an exact hand-off between days, so a feed with a long history never
    lands in a single task.
    """
    snaps = polls(landed).groupBy("feed_id", "last_generated").agg(F.count(F.lit(1)).alias("n_polls"))
    day = floor_time("last_generated", 86400, "1970-01-01 00:00:00")
    paired = with_previous(snaps, ["feed_id"], ["last_generated"], ["last_generated"], day)
    gaps = paired.withColumn(
        "gap", seconds_between(F.col("prev_last_generated"), F.col("last_generated"))
    ).withColumn("partition_key", partition_key(floor_time("last_generated", width_seconds, origin)))
    return (
        gaps.groupBy("feed_id", "partition_key")
        .agg(
            F.sum("n_polls").cast("long").alias("n_polls"),
            F.count(F.lit(1)).alias("n_snapshots"),
            F.max("gap").alias("max_gap_seconds"),
        )
        .select(
            "feed_id",
            "partition_key",
            "n_polls",
            "n_snapshots",
            (F.col("n_polls") - F.col("n_snapshots")).alias("n_stale_polls"),
            "max_gap_seconds",
        )
    )


def late_landings(
    landed: DataFrame, grace_seconds: int = 0, width_seconds: int = WINDOW_SECONDS, origin=WINDOW_ORIGIN
) -> DataFrame:
    """Polls that landed at or after the end of their snapshot's window plus ``grace``."""
    p = polls(landed)
    start = floor_time("last_generated", width_seconds, origin)
    end = add_seconds(start, width_seconds)
    return (
        p.withColumn("_end", end)
        .withColumn("partition_key", partition_key(start))
        .where(F.col("received_at") >= add_seconds(F.col("_end"), grace_seconds))
        .select(
            *POLL,
            "partition_key",
            seconds_between(F.col("_end"), F.col("received_at")).alias("seconds_late"),
            "n_rows",
        )
    )


def duplicate_entities(landed: DataFrame) -> DataFrame:
    """Trips listed more than once within a single landing of a poll.

    An exact duplicate landing shares ``received_at`` and doubles every count,
    so each trip's count is divided by the number of landings, the least count
    over the poll's trips. Counting combines copies map-side first, so a poll
    landed many times is reduced before it moves; the per-poll minimum then
    runs over one row per (poll, trip).
    """
    counted = landed.groupBy(*POLL, "trip_id").agg(F.count(F.lit(1)).alias("_n"))
    per_poll = Window.partitionBy(*POLL)
    return (
        counted.withColumn("_landings", F.min("_n").over(per_poll))
        .withColumn("n_listed", F.floor(F.col("_n") / F.col("_landings")).cast("long"))
        .where(F.col("n_listed") > 1)
        .select(*POLL, "trip_id", "n_listed")
    )


def distinct_trips_per_window(
    landed: DataFrame,
    sketch: bool = False,
    relative_error: float = 0.01,
    width_seconds: int = WINDOW_SECONDS,
    origin=WINDOW_ORIGIN,
) -> DataFrame:
    """Distinct trips listed per feed and window, with the exact row count.

    By default the distinct count is exact: a two-level aggregation whose first
    level (feed, window, trip) collapses repeats map-side, and whose groups
    are bounded by one window of one feed. ``sketch=True`` instead uses a
    HyperLogLog++ estimate with ``relative_error``, a single aggregation that
    suits very wide windows.
    """
    keyed = landed.select("feed_id", floor_time("last_generated", width_seconds, origin).alias("_ws"), "trip_id")
    if sketch:
        counted = keyed.groupBy("feed_id", "_ws").agg(
            F.approx_count_distinct("trip_id", relative_error).alias("approx_trips"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    else:
        per_trip = keyed.groupBy("feed_id", "_ws", "trip_id").agg(F.count(F.lit(1)).alias("_n"))
        counted = per_trip.groupBy("feed_id", "_ws").agg(
            F.count("trip_id").alias("approx_trips"),
            F.sum("_n").cast("long").alias("n_rows"),
        )
    return counted.select("feed_id", partition_key(F.col("_ws")).alias("partition_key"), "approx_trips", "n_rows")


def service_hourly_rollup(trips: DataFrame) -> DataFrame:
    """Trip rows and distinct trips per (feed, route, hour), per feed, and in total.

    ``trips`` carries ``feed_id``. ``level`` is 0 for detail rows, 1 for feed
    subtotals and 2 for the grand total.
    """
    hourly = trips.select("feed_id", "route_id", hour_of("updated_at").alias("hour"), "trip_id")
    grouped = hourly.groupingSets(
        [["feed_id", "route_id", "hour"], ["feed_id"], []], "feed_id", "route_id", "hour"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("trip_id").alias("n_trips"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 3, 1).otherwise(2).cast("int")
    return grouped.select("feed_id", "route_id", "hour", level.alias("level"), "n_rows", "n_trips")


def unknown_stop_references(landed: DataFrame, stops: DataFrame) -> DataFrame:
    """Stop ids named by positions or predictions that no stops row defines (exact match).

    References are counted per stop id first (partial aggregation leaves one
    row per id and partition), so the anti-join only sees distinct ids.
    """
    locations = landed.where(F.col("location").isNotNull()).select(
        F.col("location").alias("stop_id"),
        F.lit(1).alias("_loc"),
        F.lit(0).alias("_upd"),
        "last_generated",
    )
    updates = (
        landed.select(F.explode("stop_time_updates.stop_id").alias("stop_id"), "last_generated")
        .where(F.col("stop_id").isNotNull())
        .select("stop_id", F.lit(0).alias("_loc"), F.lit(1).alias("_upd"), "last_generated")
    )
    refs = locations.unionByName(updates).groupBy("stop_id").agg(
        F.sum("_loc").cast("long").alias("n_location_refs"),
        F.sum("_upd").cast("long").alias("n_update_refs"),
        F.min("last_generated").alias("first_seen"),
    )
    return refs.join(stops.select("stop_id"), "stop_id", "left_anti")


def delay_alert_rate(trips: DataFrame) -> DataFrame:
    """Share of listed trip rows carrying a delay alert, per route and hour."""
    hourly = trips.select("route_id", hour_of("updated_at").alias("hour"), "has_delay_alert")
    return (
        hourly.groupBy("route_id", "hour")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("has_delay_alert").alias("n_known"),
            F.count_if(F.col("has_delay_alert").eqNullSafe(True)).alias("n_alerts"),
        )
        .withColumn(
            "alert_rate",
            F.when(F.col("n_known") > 0, F.col("n_alerts").cast("double") / F.col("n_known")),
        )
    )
