"""Journeys: earliest arrivals by timetable and published transfer times, and times to allow by the trains that ran."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.time import add_seconds, clock_seconds, epoch_seconds, ntz
from headway.operators.timetable import RUN
from headway.sinks.folders import stored


def timetable_calls(stop_times: DataFrame, trips: DataFrame, stops: DataFrame, service: str = "Weekday") -> DataFrame:
    """Calls of one service at stations: ``trip_id, stop_sequence, station_id, arrival, departure`` (seconds after midnight).

    A stop without a parent in ``stops`` is its own station.
    """
    parents = stops.select("stop_id", "parent_station")
    running = trips.where(F.col("service_id") == service).select("trip_id")
    return (
        stop_times.join(running, "trip_id", "left_semi")
        .join(parents, "stop_id", "left")
        .select(
            "trip_id",
            "stop_sequence",
            F.coalesce("parent_station", "stop_id").alias("station_id"),
            clock_seconds("arrival_time").alias("arrival"),
            clock_seconds("departure_time").alias("departure"),
        )
    )


def earliest_arrivals(calls: DataFrame, transfers: DataFrame, depart_at: int = 8 * 3600, origin: str | None = None) -> DataFrame:
    """Earliest arrival at every station for a rider who is at ``origin`` at ``depart_at`` seconds.

    The search goes by rides. Each round takes the stations that the round before reached
    earlier than any other, finds where and from when a rider can board from there,
    and rides every trip on to its later calls. It ends when nothing gets earlier, so the
    number of rounds is the largest number of rides that pays off. Waiting costs nothing but
    time, so the earliest arrival at a station is all a later ride depends on.

    ``transfers`` says between which stations a rider can change and how long it takes;
    within a station a change takes no time unless listed, and type 3 forbids it. ``origin``
    defaults to the least station. Output ``station_id, arrival_seconds``; the origin has ``depart_at``.
    """
    calls = stored(calls)
    if origin is None:
        origin = calls.agg(F.min("station_id")).first()[0]
    spark = calls.sparkSession
    listed = transfers.select(
        F.col("from_stop_id").alias("station_id"), F.col("to_stop_id").alias("board_id"), "transfer_type", F.coalesce("min_transfer_time", F.lit(0)).alias("change")
    )
    within = calls.select("station_id").distinct().join(listed.where("station_id = board_id"), "station_id", "left_anti")
    ways = listed.where(~F.col("transfer_type").eqNullSafe(3)).drop("transfer_type")
    ways = stored(ways.unionByName(within.select("station_id", F.col("station_id").alias("board_id"), F.lit(0).alias("change"))))
    ready = spark.createDataFrame([(origin, depart_at)], "station_id string, ready int").where("station_id IS NOT NULL")
    best = spark.createDataFrame([], "station_id string, arrival int")
    earlier = Window.partitionBy("trip_id").orderBy("stop_sequence").rangeBetween(Window.unboundedPreceding, -1)
    while True:
        boarded = F.when(F.col("departure") >= F.col("ready"), F.col("departure"))
        rides = calls.join(ready, "station_id", "left").withColumn("_boarded", F.min(boarded).over(earlier))
        reached = rides.where("arrival >= _boarded").groupBy("station_id").agg(F.min("arrival").alias("arrival"))
        known = best.withColumnRenamed("arrival", "_known")
        improved = stored(reached.join(known, "station_id", "left").where("_known IS NULL OR arrival < _known").drop("_known"))
        if improved.isEmpty():
            break
        best = stored(best.unionByName(improved).groupBy("station_id").agg(F.min("arrival").alias("arrival")))
        ready = improved.join(ways, "station_id").groupBy(F.col("board_id").alias("station_id")).agg(F.min(F.col("arrival") + F.col("change")).alias("ready"))
    start = spark.createDataFrame([(origin, depart_at)], "station_id string, arrival_seconds int").where("station_id IS NOT NULL")
    return best.where(F.col("station_id") != F.lit(origin)).select("station_id", F.col("arrival").alias("arrival_seconds")).unionByName(start)


def journey_times(calls: DataFrame, stops: DataFrame) -> DataFrame:
    """How long riders must allow between two stations on one train, waiting included, by hour.

    ``calls`` comes from ``actual_stop_times``. A rider sets out at every full minute
    between the first and the last departure for the other station and takes the train that
    arrives first. Output per pair of stations and hour of setting out: ``n_journeys``, and
    the time in seconds that half (``median_seconds``) and 95 % (``allow_seconds``) of the journeys keep to.

    Rides are reduced to the earliest arrival per pair and minute before they are put in
    order. The order is kept per day, and each day hands its earliest arrival to the days
    before it, so a pair with years of trains is never sorted by one task.
    """
    stations = stops.select("stop_id", F.coalesce("parent_station", "stop_id").alias("station"))
    later = Window.partitionBy(*RUN).orderBy("stop_order").rowsBetween(1, Window.unboundedFollowing)
    calls = calls.join(stations, "stop_id")
    ahead = F.collect_list(F.struct(F.col("station").alias("to_station"), "arrival")).over(later)  # the rest of one run's stops
    rides = calls.select(F.col("station").alias("from_station"), "departure", ahead.alias("_ahead")).where("departure IS NOT NULL")
    rides = rides.select("from_station", "departure", F.inline("_ahead")).where("to_station <> from_station AND arrival >= departure")

    pair = ["from_station", "to_station"]
    left = epoch_seconds("departure")
    best = rides.groupBy(*pair, F.floor(left / 60).alias("minute")).agg(
        F.min(epoch_seconds("arrival")).alias("arrives"), F.min(F.ceil(left / 60)).alias("_opens")
    )
    best = best.withColumn("day", F.floor(F.col("minute") / 1440))
    days = best.groupBy(*pair, "day").agg(F.min("arrives").alias("low"), F.max("minute").alias("last"), F.min("_opens").alias("_opens"))
    by_day = Window.partitionBy(*pair).orderBy("day")
    days = days.select(
        *pair,
        "day",
        F.min("low").over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("_later"),
        F.coalesce(F.lag("last").over(by_day), F.col("_opens") - 1).alias("_before"),
    )
    within = Window.partitionBy(*pair, "day").orderBy("minute")
    best = best.join(days, [*pair, "day"]).select(
        *pair,
        "minute",
        F.least(F.min("arrives").over(within.rowsBetween(0, Window.unboundedFollowing)), "_later").alias("arrives"),
        (F.coalesce(F.lag("minute").over(within), "_before") + 1).alias("since"),
    )
    # Everyone who sets out after the train before waits for this one.
    sets_out = F.explode(F.sequence("since", "minute")).alias("minute")
    journeys = best.where("since <= minute").select(*pair, "arrives", sets_out)
    lengths = journeys.groupBy(*pair, F.floor(F.col("minute") / 60).alias("_hour")).agg(
        F.sort_array(F.collect_list(F.col("arrives") - F.col("minute") * 60)).alias("_seconds")  # at most 60
    )
    n = F.size("_seconds")
    least = lambda percent: F.element_at("_seconds", F.ceil(n * percent / 100).cast("int"))
    return lengths.select(
        *pair,
        add_seconds(ntz("1970-01-01"), F.col("_hour") * 3600).alias("hour"),
        n.cast("long").alias("n_journeys"),
        least(50).alias("median_seconds"),
        least(95).alias("allow_seconds"),
    )
