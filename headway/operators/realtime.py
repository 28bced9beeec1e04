"""Flattening realtime trip entities into the raw trip and stop-prediction tables.

Input is the landing format (one row per trip entity per landed poll, see
``headway.schemas.LANDING_SCHEMA``). Every function here is a narrow
transformation except ``distinct_trip_rows``, whose de-duplication is the one
shuffle: Spark aggregates map-side first, so repeated landings collapse before
they cross the network.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.schemas import (
    CONTENT_COLUMNS,
    DEFAULT_FEEDS,
    RAW_TRIPS_COLUMNS,
    RAW_TRIPS_SCHEMA,
    TRIP_COLUMNS,
)


def stops_left(updates: Column | str = "stop_time_updates") -> Column:
    """Number of stop predictions in a list; a null list counts 0."""
    c = F.col(updates) if isinstance(updates, str) else updates
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c)).cast("int")


def content_hashes() -> list[Column]:
    """Two 64-bit hashes, ``_content`` and ``_check``, that together tell landed trip entities apart by ``CONTENT_COLUMNS``.

    A hash skips nulls, so which values are null, also inside the stop list, is hashed with them.
    """
    gaps = F.transform(
        "stop_time_updates",
        lambda u: F.struct(u.isNull(), u["stop_id"].isNull(), u["arrival"].isNull(), u["departure"].isNull()),
    )
    values = [*CONTENT_COLUMNS, *(F.col(c).isNull() for c in CONTENT_COLUMNS), gaps]
    return [F.xxhash64(*values).alias("_content"), F.xxhash64(F.lit(1), *values).alias("_check")]


def last_update() -> Column:
    """The stop list cut to its last prediction, for jobs that look only at the terminal."""
    return F.slice("stop_time_updates", -1, 1).alias("stop_time_updates")


def arrivals_listed() -> Column:
    """The stop list without departures, for jobs that look only at predicted arrivals."""
    return F.transform("stop_time_updates", lambda u: F.struct(u["stop_id"].alias("stop_id"), u["arrival"].alias("arrival"))).alias(
        "stop_time_updates"
    )


def distinct_trip_rows(
    landed: DataFrame,
    feeds: Iterable[str] | None = DEFAULT_FEEDS,
    keep_feed: bool = False,
    keep: Sequence[Column | str] | None = None,
    by: str | None = None,
) -> DataFrame:
    """Trip entities of the listed feeds, each snapshot content counted once.

    Rows are de-duplicated on ``last_generated`` plus every trip column and the
    stop list, so a poll landed twice, a stale re-poll of an unchanged snapshot
    and a late re-landing all collapse; ``received_at`` (and ``feed_id`` unless
    ``keep_feed``) is ignored. Output: ``updated_at`` (= ``last_generated``),
    the trip columns and ``stop_time_updates``.

    With ``keep``, only ``updated_at`` (after ``feed_id``, if kept) and the columns named there come
    out, still one row per distinct content. Contents are then told apart by
    ``content_hashes``, so that whole stop lists do not cross the network. ``by`` names one of these columns for jobs that go
    on to group by it: rows are brought together by its value, and repeats drop out there.
    """
    df = landed
    if feeds is not None:
        df = df.where(F.col("feed_id").isin(list(feeds)))
    feed = ["feed_id"] if keep_feed else []
    if keep is not None:
        rows = df.select(*feed, F.col("last_generated").alias("updated_at"), *keep, *content_hashes())
        return (rows.repartition(by) if by else rows).distinct().drop("_content", "_check")
    keys = feed + CONTENT_COLUMNS
    return (
        df.select(*keys)
        .dropDuplicates(keys)
        .withColumnRenamed("last_generated", "updated_at")
    )


def to_raw_trips(rows: DataFrame, time_column: str = "updated_at", keep: Sequence[Column | str] = ()) -> DataFrame:
    """Project trip entities to the 16 ``raw_trips`` columns in their fixed order.

    Columns named in ``keep`` follow them unchanged.
    """
    return rows.select(
        F.col(time_column).alias("updated_at"),
        *[c for c in TRIP_COLUMNS if c != "has_delay_alert"],
        stops_left().alias("num_stops_left"),
        "has_delay_alert",
        *keep,
    )


def flatten_trips(landed: DataFrame) -> DataFrame:
    """One ``raw_trips`` row per landed trip entity, repeats kept.

    ``updated_at`` is the feed's own ``last_generated`` (not the landing time)
    and ``num_stops_left`` counts every stop prediction before any trimming; a
    trip with a null or empty list still gets a row, with 0.
    """
    return to_raw_trips(landed, "last_generated")


def _updates_with_position(updates: Column) -> Column:
    return F.transform(
        updates,
        lambda u, i: F.struct(
            u["stop_id"].alias("stop_id"),
            u["arrival"].alias("arrival"),
            u["departure"].alias("departure"),
            i.alias("pos"),
        ),
    )


def _explode_updates(
    df: DataFrame, time_column: str, updates: Column, with_position: bool, keep: Sequence[str] = ()
) -> DataFrame:
    cols = ["updated_at", "trip_id", "stop_id", "arrival", "departure"] + (["pos"] if with_position else [])
    return (
        df.select(
            F.col(time_column).alias("updated_at"),
            "trip_id",
            *keep,
            F.inline(updates),
        )
        .select(*cols, *keep)
    )


def flatten_stop_updates(
    landed: DataFrame,
    with_position: bool = True,
    time_column: str = "last_generated",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per stop prediction of every trip entity, with its 0-based list position.

    Null or empty lists give no rows, so the row count is the sum of list
    lengths. Columns named in ``keep`` are carried through unchanged.
    """
    return _explode_updates(
        landed, time_column, _updates_with_position(F.col("stop_time_updates")), with_position, keep
    )


def endpoint_updates(updates: Column | str = "stop_time_updates") -> Column:
    """The first and last element of a prediction list, by position, with ``pos``.

    Zero elements give an empty list, one gives one, two or more give exactly
    the first and the last even when they are equal. Chosen by position only,
    never by arrival time.
    """
    c = F.col(updates) if isinstance(updates, str) else updates
    last = F.size(c) - 1
    return F.filter(_updates_with_position(c), lambda u: (u["pos"] == 0) | (u["pos"] == last))


def endpoint_stop_updates(
    landed: DataFrame,
    with_position: bool = True,
    time_column: str = "last_generated",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Only the first and last stop prediction of each trip entity.

    The list is trimmed before it is exploded, so at most two rows per entity
    are ever generated; the row count is the sum of ``least(list length, 2)``.
    """
    return _explode_updates(landed, time_column, endpoint_updates(), with_position, keep)


def trip_summary(landed: DataFrame, time_column: str = "last_generated") -> DataFrame:
    """Per trip entity: its service (route), direction and number of stops left.

    Stops whose predicted times are already past still count; a null list is 0.
    """
    return landed.select(
        F.col(time_column).alias("updated_at"),
        "trip_id",
        F.col("route_id").alias("service"),
        "direction",
        stops_left().alias("stops_left"),
    )


def union_feeds(*frames: DataFrame) -> DataFrame:
    """Stack per-feed ``raw_trips`` tables by column name, duplicates kept.

    Layouts lacking a column (the 15-column layout without ``nyc_train_id``)
    get nulls; the result has the 16 ``raw_trips`` columns in fixed order.
    """
    if not frames:
        raise ValueError("union_feeds needs at least one table")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    missing = [c for c in RAW_TRIPS_COLUMNS if c not in stacked.columns]
    for name in missing:
        stacked = stacked.withColumn(name, F.lit(None).cast(RAW_TRIPS_SCHEMA[name].dataType))
    return stacked.select(*RAW_TRIPS_COLUMNS)


def strict_cast(column: Column, name: str, data_type: T.DataType) -> Column:
    """Cast that fails the job on a non-null value that does not fit ``data_type``.

    A number with a fraction does not fit an integer column.

    Works the same whether or not ANSI mode is on: ``try_cast`` detects the bad
    value and ``raise_error`` stops the task with the column name in the message.
    """
    converted = column.try_cast(data_type)
    misfit = converted.isNull()
    if isinstance(data_type, T.IntegralType):
        number = column.try_cast("double")
        misfit = misfit | F.coalesce(number != F.floor(number), F.lit(False))
    return F.when(
        column.isNotNull() & misfit,
        F.raise_error(F.concat(F.lit(f"value does not fit {name} {data_type.simpleString()}: "), column.cast("string"))),
    ).otherwise(converted)


def conform_schema(df: DataFrame, schema: T.StructType = RAW_TRIPS_SCHEMA) -> DataFrame:
    """Give ``df`` exactly the columns of ``schema``, in order and with its types.

    Missing columns are filled with nulls, extra columns are dropped and a value
    that cannot be cast fails the run rather than turning into a silent null.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[field.name].dataType == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(strict_cast(F.col(field.name), field.name, field.dataType).alias(field.name))
    return df.select(*cols)
