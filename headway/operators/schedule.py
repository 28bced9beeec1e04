"""Schedule (GTFS) analysis: calls, shapes, trip starts, service spans and stop patterns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.ids import after_first_underscore
from headway.functions.time import SERVICE_DATE, add_seconds, clock_seconds, clock_text, ntz, to_datetime


def stop_times_matching(stop_times: DataFrame, pattern: str = "_6", literal: bool = True) -> DataFrame:
    """Scheduled calls whose trip id contains ``pattern`` anywhere (case-sensitive).

    Taken literally by default, so ``_`` is an ordinary character and ``_6``
    matches ``..._6..N`` as well as ``..._600_A..N``; ``literal=False`` reads it
    as a Java regular expression. A null trip id never matches. The
    ``contains`` test is pushed into the Parquet scan.
    """
    test = F.col("trip_id").contains(pattern) if literal else F.col("trip_id").rlike(pattern)
    return stop_times.where(test)


def with_trip_key(stop_times: DataFrame, column: str = "trip_id", name: str = "id") -> DataFrame:
    """Add the text after the first underscore of the trip id (the realtime trip key).

    ``a_b_c`` gives ``b_c``, ``a_`` gives ``''`` and no underscore or null gives null.
    """
    return stop_times.withColumn(name, after_first_underscore(column))


def _stations(stops: DataFrame) -> DataFrame:
    return stops.where(F.col("location_type") == 1).select(
        "stop_id", "stop_name", F.col("stop_lat").alias("_lat"), F.col("stop_lon").alias("_lon")
    )


def shape_points_with_stations(shapes: DataFrame, stops: DataFrame) -> DataFrame:
    """Every shape point with each station lying exactly on it (left join).

    Coordinates must be equal with no tolerance; null matches null. Only
    stations (location type 1) take part, so a point on a station and its
    platforms gives one row, a point shared by two stations two rows, and an
    unmatched point one row with null station columns.
    """
    st = _stations(stops)
    cond = shapes["shape_pt_lat"].eqNullSafe(st["_lat"]) & shapes["shape_pt_lon"].eqNullSafe(st["_lon"])
    return shapes.join(st, cond, "left").select(
        "shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence", "stop_id", "stop_name"
    )


def shape_stations(shapes: DataFrame, stops: DataFrame) -> DataFrame:
    """Only the shape points lying exactly on a station, once per such station.

    The null filter on the joined side lets Catalyst turn the left join into
    an inner join.
    """
    return shape_points_with_stations(shapes, stops).where(F.col("stop_id").isNotNull())


def preview(df: DataFrame, order_by: Sequence[str | Column] = ("trip_id",), n: int = 10) -> DataFrame:
    """First ``n`` rows of ``df`` in the stated order (strings compare by code point).

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): each
    partition keeps its best ``n`` rows and only those reach the final merge.
    """
    return df.orderBy(*order_by).limit(n)


def trip_starts(stop_times: DataFrame) -> DataFrame:
    """Start of each scheduled trip: the departure of its lowest ``stop_sequence``.

    Output ``trip_id, start_seconds`` (seconds after midnight, may pass 24 h;
    null when that departure is empty).
    """
    first = stop_times.groupBy("trip_id").agg(
        F.min(F.struct("stop_sequence", "departure_time")).alias("_first")
    )
    return first.select("trip_id", clock_seconds(F.col("_first.departure_time")).alias("start_seconds"))


def scheduled_service_span(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Per route and direction: scheduled trips and the first and last start."""
    starts = trip_starts(stop_times)
    joined = trips.select("trip_id", "route_id", "direction_id").join(starts, "trip_id", "left")
    return joined.groupBy("route_id", "direction_id").agg(
        F.count(F.lit(1)).alias("n_trips"),
        clock_text(F.min("start_seconds")).alias("first_departure"),
        clock_text(F.max("start_seconds")).alias("last_departure"),
    )


def scheduled_trips_per_hour(
    trips: DataFrame, stop_times: DataFrame, by: Sequence[str] = ("route_id", "direction_id")
) -> DataFrame:
    """Trip starts per route, direction and clock hour, with the mean scheduled headway.

    ``by`` lists the columns of ``trips`` to group by; with ``service_id`` among
    them, trips that run on different days are not mixed.
    """
    starts = trip_starts(stop_times).where(F.col("start_seconds").isNotNull())
    joined = trips.select("trip_id", *by).join(starts, "trip_id")
    return (
        joined.groupBy(*by, F.floor(F.col("start_seconds") / 3600).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_starts"))
        .withColumn("mean_headway_seconds", F.lit(3600.0) / F.col("n_starts"))
    )


def route_stop_patterns(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Distinct ordered stop lists each route and direction runs, with trip counts.

    A trip's list is its calls sorted by ``stop_sequence``; it is built per
    trip (a bounded group) and then counted per (route, direction, list).
    """
    lists = stop_times.groupBy("trip_id").agg(
        F.sort_array(F.collect_list(F.struct("stop_sequence", "stop_id"))).alias("_calls")
    ).select("trip_id", F.col("_calls.stop_id").alias("pattern"))
    return (
        trips.select("trip_id", "route_id", "direction_id")
        .join(lists, "trip_id")
        .groupBy("route_id", "direction_id", "pattern")
        .agg(F.count(F.lit(1)).alias("n_trips"))
        .withColumn("n_stops", F.size("pattern").cast("int"))
    )


def scheduled_calls(
    trips: DataFrame, stop_times: DataFrame, service_date: dt.date | str = SERVICE_DATE
) -> DataFrame:
    """Scheduled calls keyed for matching realtime predictions.

    Output ``schedule_trip_id, trip_key, route_id, direction_id, stop_id,
    stop_sequence, arrival_seconds, scheduled_arrival``: the key is the text after the first
    underscore of the schedule trip id, and the arrival is ``service_date``
    midnight plus the clock value, ``arrival_seconds``.
    """
    base = ntz(to_datetime(service_date))
    t = trips.select(
        F.col("trip_id").alias("schedule_trip_id"),
        after_first_underscore("trip_id").alias("trip_key"),
        "route_id",
        "direction_id",
    ).where(F.col("trip_key").isNotNull())
    st = stop_times.select(
        F.col("trip_id").alias("schedule_trip_id"),
        "stop_id",
        "stop_sequence",
        clock_seconds("arrival_time").alias("arrival_seconds"),
    ).withColumn("scheduled_arrival", add_seconds(base, F.col("arrival_seconds")))
    return t.join(st, "schedule_trip_id")
