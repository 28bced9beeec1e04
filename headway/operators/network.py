"""Route network: how many routes a rider boards between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route_station_pairs(route_stops: DataFrame, stops: DataFrame) -> DataFrame:
    """Distinct (route, station) pairs: each served stop mapped to its parent station.

    A stop without a stops row or without a parent is its own station.
    """
    parents = stops.select(F.col("stop_id").alias("_sid"), "parent_station")
    return (
        route_stops.join(parents, route_stops["stop_id"] == parents["_sid"], "left")
        .select("route_id", F.coalesce("parent_station", "stop_id").alias("station_id"))
        .distinct()
    )


def station_transfer_distance(
    pairs: DataFrame,
    origin: str | DataFrame | None = None,
    max_rounds: int | None = None,
) -> DataFrame:
    """Fewest routes boarded to get from ``origin`` to every reachable station.

    A breadth-first search over the route-station graph, one round per
    boarding: the routes serving the stations reached last round that were not
    boarded before, then the stations those routes serve that were not reached
    before. Each round is two joins and two anti-joins over the pair table;
    the reached set is checkpointed to the cluster's checkpoint folder each
    round so the plan stays short. The loop ends when a round reaches nothing
    new, so the number of rounds is the graph's depth (at most the number of
    routes). ``origin`` is a station id, a one-column DataFrame of station ids,
    or ``None`` for the smallest station id in the graph.

    Output ``station_id, boardings`` (0 for the origin).
    """
    pairs = pairs.select("route_id", "station_id").where(
        F.col("route_id").isNotNull() & F.col("station_id").isNotNull()
    )
    spark = pairs.sparkSession
    if origin is None:
        frontier = pairs.groupBy().agg(F.min("station_id").alias("station_id")).where(F.col("station_id").isNotNull())
    elif isinstance(origin, DataFrame):
        frontier = origin.select(F.col(origin.columns[0]).alias("station_id"))
    else:
        frontier = spark.createDataFrame([(origin,)], "station_id string")
    frontier = frontier.distinct().checkpoint()
    reached = frontier.withColumn("boardings", F.lit(0)).checkpoint()
    boarded = spark.createDataFrame([], "route_id string")
    rounds = 0
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            break
        new_routes = (
            pairs.join(frontier, "station_id", "left_semi")
            .select("route_id")
            .distinct()
            .join(boarded, "route_id", "left_anti")
            .checkpoint()
        )
        if new_routes.isEmpty():
            break
        rounds += 1
        boarded = boarded.unionByName(new_routes).checkpoint()
        frontier = (
            pairs.join(new_routes, "route_id", "left_semi")
            .select("station_id")
            .distinct()
            .join(reached.select("station_id"), "station_id", "left_anti")
            .checkpoint()
        )
        reached = reached.unionByName(frontier.withColumn("boardings", F.lit(rounds))).checkpoint()
    return reached.select("station_id", F.col("boardings").cast("int"))
