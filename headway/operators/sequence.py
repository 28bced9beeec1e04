"""Lookups of the previous row and of the next event that stay balanced when one key is very hot."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the preceding
    row of the same ``by`` group in ``order`` (ascending, nulls first); null on a
    group's first row.

    A plain ``lag`` over ``Window.partitionBy(by)`` puts a whole group in one
    task, which fails when one key (a busy platform, a trunk route) holds a
    large share of the rows. Here rows are windowed per ``(by, bucket)``, where
    ``bucket`` is a coarse, order-compatible slice such as the day of the first
    order column. Only the first row of each slice needs a value from outside
    it: the last row of the nearest earlier non-empty slice, found on a table
    with one row per (group, slice). The result is exact.
    """
    by = list(by)
    order = list(order)
    carry = list(carry)
    b = df.withColumn("_bucket", bucket)
    in_slice = Window.partitionBy(*by, "_bucket").orderBy(*order)
    b = b.withColumn("_rn", F.row_number().over(in_slice))
    for c in carry:
        b = b.withColumn(prefix + c, F.lag(c).over(in_slice))
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(f"_c_{c}") for c in carry]
    tails = b.groupBy(*by, "_bucket").agg(F.max(F.struct(*fields)).alias("_last"))
    slices = Window.partitionBy(*by).orderBy("_bucket")
    tails = tails.withColumn("_prev_last", F.lag("_last").over(slices)).select(
        *[F.col(k).alias(f"_k_{k}") for k in by], F.col("_bucket").alias("_k_bucket"), "_prev_last"
    )
    carried = [prefix + c for c in carry]
    heads = b.where(F.col("_rn") == 1).drop(*carried)
    cond = F.lit(True)
    for k in by:
        cond = cond & heads[k].eqNullSafe(tails[f"_k_{k}"])
    cond = cond & heads["_bucket"].eqNullSafe(tails["_k_bucket"])
    heads = heads.join(tails, cond, "left")
    heads = heads.select(
        *[c for c in b.columns if c not in carried],
        *[F.col("_prev_last")[f"_c_{c}"].alias(prefix + c) for c in carry],
    ).select(*b.columns)
    rest = b.where(F.col("_rn") > 1)
    return rest.unionByName(heads).drop("_bucket", "_rn")


def session_spans(df: DataFrame, by: Sequence[str], time: str, gap_seconds: int, bucket: Column) -> DataFrame:
    """One row per session: the ``by`` columns, ``session_start``, ``session_end`` and ``n_rows``.

    Within each ``by`` group, rows ordered by ``time`` start a new session when
    more than ``gap_seconds`` passed since the previous row. Rows are first
    reduced to sessions within their ``bucket``, a slice of ``time`` such as its
    day, so no task holds a whole group; sessions that go on in the next slice
    are then joined on a table with a few rows per (group, slice). ``time``
    must not be null.
    """
    by = list(by)

    def starts(order: Window, begin: str, end: str) -> Column:
        """Start of the session each row belongs to, in ``order``."""
        before = F.lag(end).over(order)
        return F.when(before.isNull() | ((F.col(begin) - before).cast("long") > gap_seconds), F.col(begin))

    in_slice = Window.partitionBy(*by, "_bucket").orderBy(time)
    rows = df.select(*by, time, bucket.alias("_bucket")).withColumn("_new", starts(in_slice, time, time))
    rows = rows.withColumn("_from", F.max("_new").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    parts = rows.groupBy(*by, "_bucket", "_from").agg(F.max(time).alias("_to"), F.count(F.lit(1)).alias("_n"))
    in_group = Window.partitionBy(*by).orderBy("_from")
    parts = parts.withColumn("_new", starts(in_group, "_from", "_to"))
    parts = parts.withColumn("session_start", F.max("_new").over(in_group.rowsBetween(Window.unboundedPreceding, 0)))
    return parts.groupBy(*by, "session_start").agg(F.max("_to").alias("session_end"), F.sum("_n").alias("n_rows"))


def with_next(
    rows: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    time: str,
    carry: Sequence[str] = (),
    strictly: bool = True,
    bucket: Callable[[Column], Column] = lambda at: at.cast("date"),
) -> DataFrame:
    """``rows`` with ``next``: the earliest event of the same ``by`` values after the row's ``time``.

    ``next`` is a struct of ``time`` and the ``carry`` columns of the event, null if none
    follows. Unless ``strictly``, an event at the same time counts. Null keys match each other.
    No pairs are built: rows and events are sorted together, in slices of time
    given by ``bucket``. A row without a later event in its slice takes the first event
    of the nearest later slice that has one, found on one row per key and slice.
    """
    by = list(by)
    told = events.select(*by, F.col(time).alias("_at"), F.struct(time, *carry).alias("_event"))
    asked = rows.select(*by, F.col(time).alias("_at"), F.struct(*rows.columns).alias("_row"))
    both = told.unionByName(asked, allowMissingColumns=True).withColumn("_slice", bucket(F.col("_at")))
    is_event = F.col("_row").isNull()
    turn = is_event.asc() if strictly else is_event.desc()
    later_first = Window.partitionBy(*by, "_slice").orderBy(F.desc("_at"), turn, F.desc("_event"))
    both = both.withColumn("_found", F.last("_event", ignorenulls=True).over(later_first.rowsBetween(Window.unboundedPreceding, 0)))
    slices = both.groupBy(*by, "_slice").agg(F.min("_event").alias("_first"))
    beyond = Window.partitionBy(*by).orderBy(F.desc("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*(F.col(k).alias(f"_k_{k}") for k in [*by, "_slice"]), F.min("_first").over(beyond).alias("_beyond"))
    same = F.lit(True)
    for k in [*by, "_slice"]:
        same = same & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    answered = both.where(F.col("_row").isNotNull()).join(slices, same)
    return answered.select("_row.*", F.coalesce("_found", "_beyond").alias("next"))
