"""Features of each service over time, with the alerts that follow as a label to learn from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.time import add_seconds
from headway.operators.sequence import with_next, with_previous


def service_trend_features(landed: DataFrame, horizon: dt.timedelta = dt.timedelta(minutes=15)) -> DataFrame:
    """Delay alerts of every snapshot and service, their recent trend and what follows.

    Per snapshot and service (null is one service): ``n_trips``, ``new_trips`` (absent from
    the service's previous snapshot; null for the first), ``alert_share`` (trips with an
    alert), ``recent_alert_share`` (its mean over the snapshots of the last ``horizon``) and
    ``next_alert_share`` (that of the first snapshot ``horizon`` later or more). Only the last
    one reads later snapshots. Repeated and late landings change nothing.
    """
    day = F.col("updated_at").cast("date")
    seconds = int(horizon.total_seconds())
    trips = landed.groupBy(F.col("route_id").alias("service"), F.col("last_generated").alias("updated_at"), "trip_id").agg(
        F.max(F.col("has_delay_alert").eqNullSafe(True)).alias("alert")
    )
    trips = with_previous(trips, ["service", "trip_id"], ["updated_at"], ["updated_at"], day, "seen_")
    snapshots = trips.groupBy("service", "updated_at").agg(
        F.count("*").alias("n_trips"), (F.count_if("alert") / F.count("*")).alias("alert_share")
    )
    snapshots = with_previous(snapshots, ["service"], ["updated_at"], ["updated_at"], day)
    before = snapshots.select(F.col("service").alias("_service"), F.col("updated_at").alias("_at"), "prev_updated_at")
    met = trips.join(before, F.col("service").eqNullSafe(F.col("_service")) & (F.col("updated_at") == F.col("_at")))
    new = F.count_if(F.col("seen_updated_at").isNull() | (F.col("seen_updated_at") < F.col("prev_updated_at")))
    new = met.groupBy("_service", "_at").agg(F.when(F.max("prev_updated_at").isNotNull(), new).alias("new_trips"))
    # Each snapshot also joins the slice of the day in which its horizon ends.
    sliced = snapshots.withColumn("_slice", F.explode(F.array_distinct(F.array(day, add_seconds("updated_at", seconds).cast("date")))))
    recent = F.expr(
        "avg(alert_share) OVER (PARTITION BY service, _slice ORDER BY updated_at"
        f" RANGE BETWEEN INTERVAL '{seconds - 1}.999999' SECOND PRECEDING AND CURRENT ROW)"
    )
    sliced = sliced.withColumn("recent_alert_share", recent).where(F.col("_slice") == day).drop("_slice", "prev_updated_at")
    ahead = sliced.withColumn("at", add_seconds("updated_at", seconds))
    events = snapshots.select("service", F.col("updated_at").alias("at"), F.col("alert_share").alias("share"))
    found = with_next(ahead, events, ["service"], "at", ["share"], strictly=False)
    found = found.join(new, F.col("service").eqNullSafe(F.col("_service")) & (F.col("updated_at") == F.col("_at")))
    return found.select(
        "updated_at", "service", "n_trips", "new_trips", "alert_share", "recent_alert_share", F.col("next.share").alias("next_alert_share")
    )
