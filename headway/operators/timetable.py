"""The timetable that trains really ran, and reports built on it.

A run is a trip id of one feed on one service date. Its calls are rebuilt from the
stop predictions of all snapshots: the last word on an arrival is the newest
snapshot that gives one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.ids import after_first_underscore
from headway.functions.time import SERVICE_DATE, add_seconds, at_clock, epoch_seconds, hour_of, ntz, seconds_between, to_datetime

RUN = ("feed_id", "start_date", "trip_id")
EARTH_RADIUS_M = 6371000.0


def newest_snapshots(landed: DataFrame) -> DataFrame:
    """Time of the newest snapshot of each feed: ``feed_id, newest``."""
    return landed.groupBy("feed_id").agg(F.max("last_generated").alias("newest"))


def actual_stop_times(landed: DataFrame, stops: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """When each run reached and left each stop that ``stops`` knows.

    Arrival and departure are each taken from the newest snapshot that gives one (the
    latest, if it gives several). A call is left out while it may still change: when the
    feed's newest snapshot lists the run with that stop, or with no stops at all. So are
    runs never seen underway. ``stop_order`` ranks the calls of a run by arrival
    (departure where there is none), then stop. Repeated landings change nothing.

    Predictions are reduced per run and stop before the first shuffle; the second holds
    one row per call. Pass ``newest`` (see ``newest_snapshots``) when ``landed`` is only
    part of the snapshots, such as one service date.
    """
    newest = newest_snapshots(landed) if newest is None else newest
    blank = F.coalesce(F.size("stop_time_updates"), F.lit(0)) <= 0
    listed = landed.select(
        *RUN, "last_generated", F.col("underway").eqNullSafe(True).alias("_underway"), blank.alias("_blank"), F.inline_outer("stop_time_updates")
    )
    given = lambda name: F.max(F.when(F.col(name).isNotNull(), F.struct("last_generated", name)))[name].alias(name)
    calls = listed.groupBy(*RUN, "stop_id").agg(
        given("arrival"),
        given("departure"),
        F.max("last_generated").alias("_listed"),
        F.max(F.when(F.col("_blank"), F.col("last_generated"))).alias("_blank"),
        F.max("_underway").alias("_underway"),
    )
    run = Window.partitionBy(*RUN)
    calls = calls.withColumns({"_blank": F.max("_blank").over(run), "_underway": F.max("_underway").over(run)})
    calls = calls.where(F.col("_underway") & F.coalesce("arrival", "departure").isNotNull()).join(newest, "feed_id")
    over = (F.col("_listed") < F.col("newest")) & (F.col("_blank").isNull() | (F.col("_blank") < F.col("newest")))
    calls = calls.where(over).join(stops.select("stop_id"), "stop_id", "left_semi")
    order = F.row_number().over(run.orderBy(F.coalesce("arrival", "departure"), "stop_id"))
    return calls.select(*RUN, "stop_id", order.alias("stop_order"), "arrival", "departure")


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between two points on a sphere."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), F.lit(2.0))
    part = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), part)))


def shape_distances(shapes: DataFrame) -> DataFrame:
    """Shape points with ``along``, their distance in metres from the start of the shape."""
    order = Window.partitionBy("shape_id").orderBy("shape_pt_sequence")
    before = lambda name: F.lag(name).over(order)
    step = great_circle_m(before("shape_pt_lat"), before("shape_pt_lon"), F.col("shape_pt_lat"), F.col("shape_pt_lon"))
    return shapes.withColumn("_step", F.coalesce(step, F.lit(0.0))).withColumn("along", F.sum("_step").over(order)).drop("_step")


def run_shapes(trips: DataFrame) -> DataFrame:
    """Shape of each realtime trip id: the least one among the scheduled trips it stands for."""
    keyed = trips.select(after_first_underscore("trip_id").alias("trip_id"), "shape_id").where("trip_id IS NOT NULL AND shape_id IS NOT NULL")
    return keyed.groupBy("trip_id").agg(F.min("shape_id").alias("shape_id"))


def stops_along_shapes(calls: DataFrame, stops: DataFrame, shapes: DataFrame) -> DataFrame:
    """Place of each stop on each shape that serves it: ``shape_id, stop_id, along``.

    ``calls`` holds ``shape_id`` and ``stop_id``. A stop lies at the nearest point of the
    shape (ties: the first). Each shape meets only its own stops.
    """
    served = calls.select("shape_id", "stop_id").distinct().join(stops.select("stop_id", "stop_lat", "stop_lon"), "stop_id")
    away = great_circle_m(F.col("stop_lat"), F.col("stop_lon"), F.col("shape_pt_lat"), F.col("shape_pt_lon"))
    nearest = F.min(F.struct(away.alias("away"), "shape_pt_sequence", "along"))
    return served.join(shape_distances(shapes), "shape_id").groupBy("shape_id", "stop_id").agg(nearest["along"].alias("along"))


def segment_speeds(calls: DataFrame, trips: DataFrame, stops: DataFrame, shapes: DataFrame) -> DataFrame:
    """How fast trains ran between successive stops, measured along the shape of their route.

    ``calls`` comes from ``actual_stop_times``. Pairs of calls without a time or with none
    between them are left out, as are runs whose shape is unknown. Output per shape and
    pair of stops: ``n_runs``, ``length_m`` and ``median_kmh``. The median keeps one count
    per different duration, so a busy segment is no burden.
    """
    calls = calls.join(run_shapes(trips), "trip_id")
    places = stops_along_shapes(calls, stops, shapes)
    before = lambda name: F.lag(name).over(Window.partitionBy(*RUN).orderBy("stop_order"))
    pairs = calls.select(
        "shape_id",
        before("stop_id").alias("from_stop"),
        F.col("stop_id").alias("to_stop"),
        seconds_between(before("departure"), F.col("arrival")).alias("seconds"),
    ).where("seconds > 0")
    end = lambda name: places.select("shape_id", F.col("stop_id").alias(f"{name}_stop"), F.col("along").alias(f"_{name}"))
    pairs = pairs.join(end("from"), ["shape_id", "from_stop"]).join(end("to"), ["shape_id", "to_stop"])
    pairs = pairs.withColumn("length_m", F.abs(F.col("_to") - F.col("_from")))
    return pairs.groupBy("shape_id", "from_stop", "to_stop").agg(
        F.count("*").alias("n_runs"),
        F.max("length_m").alias("length_m"),
        F.median(F.col("length_m") / F.col("seconds") * 3.6).alias("median_kmh"),
    )


def service_scorecard(
    landed: DataFrame,
    calls: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    service_date: dt.date | str = SERVICE_DATE,
    allowance: dt.timedelta = dt.timedelta(minutes=5),
) -> DataFrame:
    """Scheduled trips per route and hour, those that ran and those that reached their terminal on time.

    A scheduled trip counts if it was due at its last stop while snapshots were taken. It
    ran if its realtime trip was ever underway on ``service_date``, and was on time if
    ``calls`` (from ``actual_stop_times``) has it at that stop no later than ``allowance``
    after it was due.
    """
    last = stop_times.groupBy("trip_id").agg(F.max(F.struct("stop_sequence", "stop_id", "arrival_time")).alias("_last"))
    due = trips.select("trip_id", "route_id", after_first_underscore("trip_id").alias("run_id")).where("run_id IS NOT NULL").join(last, "trip_id")
    due = due.select("route_id", "run_id", F.col("_last.stop_id").alias("stop_id"), at_clock(F.col("_last.arrival_time"), service_date).alias("due"))
    seen = landed.agg(F.min("last_generated").alias("first"), F.max("last_generated").alias("last"))
    due = due.join(F.broadcast(seen), F.col("due").between(F.col("first"), F.col("last")))  # one row
    today = F.col("start_date") == ntz(to_datetime(service_date)).cast("date")
    ran = landed.where(today & F.col("underway")).select(F.col("trip_id").alias("run_id")).distinct().withColumn("ran", F.lit(1))
    reached = calls.where(today).groupBy(F.col("trip_id").alias("run_id"), "stop_id").agg(F.min("arrival").alias("reached"))
    found = due.join(ran, "run_id", "left").join(reached, ["run_id", "stop_id"], "left")
    on_time = F.col("reached") <= add_seconds("due", int(allowance.total_seconds()))
    return found.groupBy("route_id", hour_of("due").alias("hour")).agg(
        F.count("*").alias("n_scheduled"), F.count("ran").alias("n_ran"), F.count_if(on_time).alias("n_on_time")
    )


CELL_M = 1000  # shapes are cut into cells of this length to look points up


def train_map(calls: DataFrame, trips: DataFrame, stops: DataFrame, shapes: DataFrame) -> DataFrame:
    """Where every train was on the map at each full minute, from its first to its last arrival.

    ``calls`` comes from ``actual_stop_times``; where a call lacks its arrival or departure,
    the other stands in. A train waits at a stop until its departure and then moves evenly
    along the shape of its route, to be at the next stop on arrival. Runs whose
    shape is unknown are left out. Output per run and ``minute``: ``lat``, ``lon`` and
    ``next_stop_name``, null at the last stop.

    Only stretches of the shape in the same cell meet a position, so the cost follows the
    number of rows and not the length of the shapes.
    """
    calls = calls.join(run_shapes(trips), "trip_id").join(stops.select("stop_id", "stop_name"), "stop_id")
    places = stops_along_shapes(calls, stops, shapes)
    arrives = epoch_seconds(F.coalesce("arrival", "departure"))
    calls = calls.join(places, ["shape_id", "stop_id"]).select(
        *RUN, "shape_id", "stop_order", "stop_name", "along", arrives.alias("arrives"), epoch_seconds(F.coalesce("departure", "arrival")).alias("leaves")
    )
    ahead = lambda name: F.lead(name).over(Window.partitionBy(*RUN).orderBy("stop_order"))
    legs = calls.withColumns({"_next": ahead("arrives"), "_to": ahead("along"), "next_stop_name": ahead("stop_name")})
    # The leg from a stop lasts until the next arrival; the last stop has the moment of arrival alone.
    first, last = F.ceil(F.col("arrives") / 60), F.when(F.col("_next").isNull(), F.floor(F.col("arrives") / 60)).otherwise(F.ceil(F.col("_next") / 60) - 1)
    legs = legs.withColumns({"_first": first, "_last": last}).where("_first <= _last").withColumn("_minute", F.explode(F.sequence("_first", "_last")))
    gone = (F.col("_minute") * 60 - F.col("leaves")) / (F.col("_next") - F.col("leaves"))
    moved = F.when((F.col("_minute") * 60 > F.col("leaves")) & F.col("_next").isNotNull(), F.col("along") + (F.col("_to") - F.col("along")) * gone)
    inside = F.greatest(F.least(moved, F.greatest("along", "_to")), F.least("along", "_to"))
    legs = legs.withColumn("_at", F.when(moved.isNull(), F.col("along")).otherwise(inside)).withColumn("_cell", F.floor(F.col("_at") / CELL_M))

    after = lambda name: F.lead(name).over(Window.partitionBy("shape_id").orderBy("shape_pt_sequence"))
    lines = shape_distances(shapes).select(
        "shape_id", F.col("along").alias("_from"), after("along").alias("_end"), *(F.struct(F.col(c).alias("a"), after(c).alias("b")).alias(c) for c in ("shape_pt_lat", "shape_pt_lon"))
    )
    cells = F.sequence(F.floor(F.col("_from") / CELL_M), F.floor(F.coalesce("_end", "_from") / CELL_M))
    lines = lines.withColumn("_cell", F.explode(cells))
    found = legs.join(lines, ["shape_id", "_cell"]).where((F.col("_from") <= F.col("_at")) & (F.col("_end").isNull() | (F.col("_at") < F.col("_end"))))
    share = (F.col("_at") - F.col("_from")) / (F.col("_end") - F.col("_from"))
    point = lambda c: F.when(F.col("_end").isNull(), F.col(c)["a"]).otherwise(F.col(c)["a"] + (F.col(c)["b"] - F.col(c)["a"]) * share)
    minute = add_seconds(ntz("1970-01-01"), F.col("_minute") * 60).alias("minute")
    return found.select(*RUN, minute, "shape_id", point("shape_pt_lat").alias("lat"), point("shape_pt_lon").alias("lon"), "next_stop_name")
