"""Delay alerts grouped into incidents: disruptions that spread from train to train along a route."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.time import add_seconds
from headway.operators.components import connected_components
from headway.operators.timetable import RUN
from headway.sinks.folders import stored


def _stretches(alerts: DataFrame, by: Sequence[str], name: str, gap_seconds: int) -> DataFrame:
    """Add ``name``: a number for the stretch of alerts with equal ``by`` columns, none over the gap apart, on one day."""
    order = Window.partitionBy(*by, "_day").orderBy("at")
    before = F.lag("at").over(order)
    begins = F.when(before.isNull() | (F.col("at") > add_seconds(before, gap_seconds)), F.col("at"))
    alerts = alerts.withColumn("_begins", begins)
    since = F.max("_begins").over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    told = [part for c in by for part in (F.col(c), F.col(c).isNull())]  # a hash alone skips nulls
    return alerts.withColumn(name, F.xxhash64(F.lit(name), *told, "_day", since)).drop("_begins")


def _overnight(alerts: DataFrame, by: Sequence[str], name: str, gap_seconds: int) -> DataFrame:
    """Links between stretches of one key that only midnight parts."""
    spans = alerts.groupBy(*by, F.col(name).alias("a")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    order = Window.partitionBy(*by).orderBy("first")
    spans = spans.select("a", "first", F.lag("a").over(order).alias("b"), F.lag("last").over(order).alias("ended"))
    return spans.where(F.col("first") <= add_seconds("ended", gap_seconds)).select("a", "b")


def delay_incidents(landed: DataFrame, stops: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """One row per disruption: where and when it began, how long it lasted, how many trains and stops it reached.

    Two alerts of a route belong together if they share the train or the stop and are at most
    ``gap`` apart, and so does whatever they are linked with in turn. Alerts without a
    location are left out. Repeated landings and their order change nothing.

    Alerts are not paired. Those of one train without a longer break form a stretch, likewise
    those at one stop, and each alert links the two stretches it lies in. Stretches are
    found day by day, so a busy stop's history is never in one task.
    """
    seconds = int(gap.total_seconds())
    alerts = landed.where(F.col("has_delay_alert") & F.col("location").isNotNull())
    alerts = alerts.select("route_id", *RUN, "location", F.col("last_generated").alias("at")).distinct()
    alerts = alerts.withColumn("_day", F.col("at").cast("date"))
    trains, places = ["route_id", *RUN], ["route_id", "location"]
    alerts = stored(_stretches(_stretches(alerts, trains, "train", seconds), places, "place", seconds))
    links = alerts.select(F.col("train").alias("a"), F.col("place").alias("b")).distinct()
    for by, name in ((trains, "train"), (places, "place")):
        links = links.unionByName(_overnight(alerts, by, name, seconds))
    groups = connected_components(links).withColumnRenamed("node", "train")
    found = alerts.join(groups, "train").groupBy("route_id", "component").agg(
        F.min(F.struct("at", "location")).alias("_first"),
        F.max("at").alias("ended_at"),
        F.count_distinct(F.struct(*RUN)).alias("n_runs"),  # the struct keeps trains without a date
        F.count_distinct("location").alias("n_stops"),
    )
    found = found.select("route_id", F.col("_first.at").alias("started_at"), F.col("_first.location").alias("stop_id"), "ended_at", "n_runs", "n_stops")
    found = found.join(stops.select("stop_id", "stop_name"), "stop_id", "left")
    return found.select("route_id", "started_at", "stop_id", "stop_name", "ended_at", "n_runs", "n_stops")
