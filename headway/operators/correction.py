"""Correct the feeds' arrival predictions by how far earlier ones missed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.time import add_seconds, ntz, seconds_between
from headway.operators.timetable import RUN, actual_stop_times


def stop_predictions(landed: DataFrame, stops: DataFrame) -> DataFrame:
    """Predicted arrivals still ahead at known stops, one per run, stop and snapshot.

    If a snapshot gives several, the latest counts. ``ahead`` is the time to the arrival in seconds.
    """
    # Rows of a trip are brought together while their lists are still whole; grouping by run and stop then happens in place.
    lists = [F.col(f"stop_time_updates.{c}").alias(f"_{c}") for c in ("stop_id", "arrival")]
    rows = landed.select(*RUN, "route_id", F.col("last_generated").alias("updated_at"), *lists).repartition("trip_id")
    listed = rows.select(*RUN, "route_id", "updated_at", F.inline(F.arrays_zip("_stop_id", "_arrival")).alias("stop_id", "arrival"))
    listed = listed.where("arrival > updated_at").join(stops.select("stop_id"), "stop_id", "left_semi")
    found = listed.groupBy(*RUN, "stop_id", "updated_at").agg(F.max("arrival").alias("predicted_arrival"), F.max("route_id").alias("route_id"))
    return found.withColumn("ahead", seconds_between("updated_at", "predicted_arrival"))


def fit_errors(predictions: DataFrame, actual: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines through the errors of past predictions against the time ahead: one per route, and one for all.

    ``actual`` comes from ``actual_stop_times``. The error is the actual arrival minus the
    predicted one. The fit is a plain aggregation, so all predictions take part.
    """
    reached = actual.where("arrival IS NOT NULL").select(*(F.col(c).alias(f"_{c}") for c in (*RUN, "stop_id")), "arrival")
    same = F.lit(True)
    for c in (*RUN, "stop_id"):
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    missed = predictions.join(reached, same).withColumn("error", seconds_between("predicted_arrival", "arrival"))
    slope = F.coalesce(F.regr_slope("error", "ahead"), F.lit(0.0))
    line = F.struct(slope.alias("slope"), (F.avg("error") - slope * F.avg("ahead")).alias("start"))
    return missed.groupBy(F.col("route_id").alias("_route")).agg(line.alias("own")), missed.agg(line.alias("common"))


def corrected_arrivals(landed: DataFrame, stops: DataFrame, since: dt.datetime | str) -> DataFrame:
    """Every prediction of the snapshots from ``since`` on, as given and corrected.

    Only earlier snapshots teach: both their predictions and the arrivals they have seen.
    A route they do not know gets the correction of all. A corrected arrival is never before its snapshot.
    """
    past = landed.where(F.col("last_generated") < ntz(since))
    own, common = fit_errors(stop_predictions(past, stops), actual_stop_times(past, stops))
    ahead = stop_predictions(landed.where(F.col("last_generated") >= ntz(since)), stops)
    ahead = ahead.join(F.broadcast(common)).join(own, F.col("route_id").eqNullSafe(F.col("_route")), "left")  # common: one row
    line = F.coalesce("own", "common")
    error = F.coalesce(F.round(line["start"] + line["slope"] * F.col("ahead")), F.lit(0.0)).cast("long")
    corrected = F.greatest("updated_at", add_seconds("predicted_arrival", error))
    return ahead.select(*RUN, "stop_id", "updated_at", "predicted_arrival", corrected.alias("corrected_arrival"))
