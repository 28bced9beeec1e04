"""Staging models over the raw tables: stations, underway trips, route stops and named predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.ids import ROUTE_IN_TRIP_ID, regex_capture

UNDERWAY_COLUMNS = [
    "updated_at",
    "trip_id",
    "start_date",
    "route_id",
    "direction",
    "location",
    "location_status",
    "departure_time",
    "underway",
    "train_assigned",
    "last_position_update",
    "current_stop_sequence_index",
    "num_stops_left",
    "has_delay_alert",
]

# White space collapsed when cleaning display names.
_SPACE = r"\s"


def stations(stops: DataFrame) -> DataFrame:
    """Stops whose ``location_type`` is 1 (stations); null, 0 and 2 are dropped."""
    return stops.where(F.col("location_type") == 1).select("stop_id", "stop_name")


def underway_trips(raw_trips: DataFrame) -> DataFrame:
    """Trip rows whose ``underway`` flag is true, in every snapshot.

    False and null are dropped. Train id and headsign are left out.
    """
    return raw_trips.where(F.col("underway").eqNullSafe(True)).select(*UNDERWAY_COLUMNS)


def route_stops(stop_times: DataFrame, pattern: str = ROUTE_IN_TRIP_ID) -> DataFrame:
    """Distinct (route, stop) pairs served by scheduled calls.

    The route is the first capture of ``pattern`` in the schedule trip id;
    calls whose trip id does not match are dropped.
    """
    return (
        stop_times.select(regex_capture("trip_id", pattern).alias("route_id"), "stop_id")
        .where(F.col("route_id").isNotNull())
        .distinct()
    )


def stop_updates_with_stops(updates: DataFrame, stops: DataFrame, location_type: int | None = None) -> DataFrame:
    """Stop predictions with the stop's name and location type.

    A left join on exact ``stop_id``: predictions for unknown stops keep null
    names, and with ``location_type`` only stops of that type match (the test
    sits in the join condition, so no prediction is ever dropped). Stop ids are
    unique, so the row count equals the input's.
    """
    s = stops.select(
        F.col("stop_id").alias("_stop_id"),
        "stop_name",
        "location_type",
    )
    if location_type is not None:
        s = s.where(F.col("location_type") == location_type)
    joined = updates.join(s, updates["stop_id"] == s["_stop_id"], "left")
    return joined.select(
        "updated_at", "trip_id", "stop_id", "arrival", "departure", "stop_name", "location_type"
    )


def clean_name(name):
    """Trim white space at both ends and collapse inner runs to one space."""
    collapsed = F.regexp_replace(name, f"{_SPACE}+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def platform_station_names(stops: DataFrame) -> DataFrame:
    """Every platform and entrance with the readable name of its parent station."""
    parents = stops.select(F.col("stop_id").alias("_parent"), F.col("stop_name").alias("station_name"))
    children = stops.where(F.col("parent_station").isNotNull()).select("stop_id", "stop_name", "parent_station")
    return children.join(parents, children["parent_station"] == parents["_parent"], "left").select(
        "stop_id",
        "stop_name",
        "parent_station",
        "station_name",
        clean_name(F.col("station_name")).alias("station_name_clean"),
    )
