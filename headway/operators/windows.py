"""Tumbling time windows: assignment, partition keys and the window calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.time import (
    WINDOW_ORIGIN,
    WINDOW_SECONDS,
    add_seconds,
    floor_time,
    ntz,
    partition_key,
    seconds_between,
    to_datetime,
)


def assign_windows(
    df: DataFrame,
    column: str = "updated_at",
    width_seconds: int = WINDOW_SECONDS,
    start: dt.datetime | str = WINDOW_ORIGIN,
) -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``partition_key`` (``yyyy-MM-dd-HH:mm``).

    Windows are ``start + k * width``; a null time or one before ``start`` gets
    null window columns and the row is kept. Pure projection: no shuffle, and
    the key does not depend on the session time zone.
    """
    ws = floor_time(column, width_seconds, start)
    return (
        df.withColumn("window_start", ws)
        .withColumn("window_end", add_seconds(F.col("window_start"), width_seconds))
        .withColumn("partition_key", partition_key(F.col("window_start")))
    )


def window_calendar(
    rows: DataFrame,
    column: str = "updated_at",
    width_seconds: int = WINDOW_SECONDS,
    start: dt.datetime | str = WINDOW_ORIGIN,
    end: dt.datetime | str | None = None,
    newest: Column | None = None,
) -> DataFrame:
    """Every window from ``start`` up to ``end`` with the number of rows in each (0 if empty).

    ``end`` defaults to the end of the window holding the newest row; ``newest``
    may give that row's time as a scalar subquery, which spares reading ``rows`` for it. The row
    counts are one small aggregate (one row per window). The calendar is
    generated on the executors from a one-row aggregate of the rows, in two
    levels: first one row per block of windows (a day's worth), spread over
    tasks, then the windows of each block. No single task or array ever holds
    the whole calendar, however long the range.
    """
    origin = ntz(to_datetime(start))
    counts = (
        rows.select(floor_time(column, width_seconds, start).alias("window_start"))
        .where(F.col("window_start").isNotNull())
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    if end is None and newest is not None:
        last = add_seconds(floor_time(newest, width_seconds, start), width_seconds)
        bound = rows.sparkSession.range(1).select(last.alias("_end"))
    elif end is None:
        bound = rows.agg(add_seconds(floor_time(F.max(column), width_seconds, start), width_seconds).alias("_end"))
    else:
        bound = rows.sparkSession.range(1).select(ntz(to_datetime(end)).alias("_end"))
    span = seconds_between(origin, F.col("_end"))
    n = F.when(span > 0, F.ceil(span / width_seconds)).otherwise(F.lit(0)).cast("long")
    per_block = max(1, 86400 // width_seconds)
    n_blocks = F.ceil(n / per_block).cast("long")
    blocks = bound.select(
        n.alias("_n"),
        F.explode(
            F.when(n > 0, F.sequence(F.lit(0).cast("long"), n_blocks - 1)).otherwise(F.array().cast("array<bigint>"))
        ).alias("_block"),
    ).repartition("_block")
    first = F.col("_block") * per_block
    last = F.least(first + per_block, F.col("_n")) - 1
    calendar = blocks.select(F.explode(F.sequence(first, last)).alias("_k")).select(
        add_seconds(origin, F.col("_k") * width_seconds).alias("window_start")
    )
    return calendar.join(counts, "window_start", "left").select(
        partition_key(F.col("window_start")).alias("partition_key"),
        "window_start",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
    )
