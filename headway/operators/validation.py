"""Checks of a newly loaded schedule: which rows break which rules.

Every check adds ``broken``, the sorted names of the rules that a row breaks, to its
table. References are checked against the tables as loaded, so a row may name one
that is itself set aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.time import clock_seconds

# Table and the column that tells which trip or stop a broken row belongs to.
SUBJECTS = {"stops": "stop_id", "trips": "trip_id", "stop_times": "trip_id", "transfers": "from_stop_id"}
CLOCK = r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"


def _with_unknown(rows: DataFrame, references: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """``rows`` with ``_unknown``: whether a column names something its table lacks. Null names nothing."""
    flags = []
    for i, (column, table, key) in enumerate(references):
        known = table.select(F.col(key).alias(f"_key{i}")).where(F.col(f"_key{i}").isNotNull()).distinct()
        rows = rows.join(known, F.col(column) == F.col(f"_key{i}"), "left")
        flags.append(F.col(column).isNotNull() & F.col(f"_key{i}").isNull())
    return rows.withColumn("_unknown", reduce(Column.__or__, flags)).drop(*(f"_key{i}" for i in range(len(references))))


def _broken(rules: dict[str, Column]) -> Column:
    """Names of the rules whose condition holds."""
    return F.array_compact(F.array(*(F.when(condition, F.lit(name)) for name, condition in sorted(rules.items())))).alias("broken")


def checked_schedule(stops: DataFrame, trips: DataFrame, stop_times: DataFrame, shapes: DataFrame, transfers: DataFrame) -> dict[str, DataFrame]:
    """The tables of a schedule by name, each row with the rules it breaks in ``broken``.

    * ``unknown_reference``: names a trip, stop or shape that its table lacks
    * ``unreadable_time``: a time is no ``HH:MM:SS`` (one-digit hours are fine, and hours past 24)
    * ``missing_time``: the first or last call of a trip lacks its arrival or departure
    * ``time_reversed``: a departure before its arrival, or either before a time of an earlier call
    """
    references = {
        "stops": (stops, [("parent_station", stops, "stop_id")]),
        "trips": (trips, [("shape_id", shapes, "shape_id")]),
        "transfers": (transfers, [("from_stop_id", stops, "stop_id"), ("to_stop_id", stops, "stop_id")]),
        "stop_times": (stop_times, [("stop_id", stops, "stop_id"), ("trip_id", trips, "trip_id")]),
    }
    checked = {name: _with_unknown(table, found) for name, (table, found) in references.items()}
    unknown = {"unknown_reference": F.col("_unknown")}
    out = {name: rows.select(*references[name][0].columns, _broken(unknown)) for name, rows in checked.items() if name != "stop_times"}

    out["shapes"] = shapes.withColumn("broken", F.array().cast("array<string>"))

    times = ("arrival_time", "departure_time")
    readable = lambda name: F.when(F.col(name).rlike(CLOCK), clock_seconds(name))
    calls = checked["stop_times"].withColumns({f"_{name}": readable(name) for name in times})
    trip = Window.partitionBy("trip_id")
    earlier = trip.orderBy("stop_sequence").rangeBetween(Window.unboundedPreceding, -1)
    calls = calls.withColumns(
        {
            "_first": F.min("stop_sequence").over(trip),
            "_last": F.max("stop_sequence").over(trip),
            "_before": F.max(F.greatest("_arrival_time", "_departure_time")).over(earlier),
        }
    )
    yes = lambda condition: F.coalesce(condition, F.lit(False))
    at_end = F.col("stop_sequence").isin(F.col("_first"), F.col("_last"))
    rules = unknown | {
        "unreadable_time": yes(~F.col("arrival_time").rlike(CLOCK)) | yes(~F.col("departure_time").rlike(CLOCK)),
        "missing_time": at_end & (F.col("arrival_time").isNull() | F.col("departure_time").isNull()),
        "time_reversed": yes(F.col("_departure_time") < F.col("_arrival_time")) | yes(F.least("_arrival_time", "_departure_time") < F.col("_before")),
    }
    out["stop_times"] = calls.select(*stop_times.columns, _broken(rules))
    return out


def broken_rules(rejected: dict[str, DataFrame]) -> DataFrame:
    """Report of the rows set aside: ``rule, table_name, id, n_rows``, where ``id`` is the trip or stop they belong to."""
    rows = [
        table.select(F.explode("broken").alias("rule"), F.lit(name).alias("table_name"), F.col(SUBJECTS[name]).alias("id"))
        for name, table in rejected.items()
    ]
    return reduce(DataFrame.unionByName, rows).groupBy("rule", "table_name", "id").agg(F.count("*").alias("n_rows"))
