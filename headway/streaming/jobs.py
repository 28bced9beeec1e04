"""Streaming jobs over landed polls, each writing a versioned sink.

Every micro-batch is reduced on its own and stored as one version; the readers
settle the result over all versions with an operation that does not depend on
the order of landing: a minimum, a maximum, a sum or a distinct count. So there
is no state and no watermark, and no row is too late, however far the clocks of
feeds differ or files land out of order. The checkpoint records which files each
batch took, so a restarted query goes on with the first new file and a
replayed batch replaces its own version.

Every ``merge_every`` batches the stream merges what earlier ones stored, by the same
operation, so that reading costs what the result holds and not what has landed. Where
``merge_every`` is None, ``merge_results`` does the same as a job of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from headway.functions.time import WINDOW_SECONDS, add_seconds, floor_time, partition_key
from headway.operators.realtime import content_hashes
from headway.schemas import CONTENT_COLUMNS, DEFAULT_FEEDS, LANDING_SCHEMA, TRIP_COLUMNS
from headway.streaming.common import landing_stream
from headway.streaming.versions import merge_versions, read_versions, write_version

MERGE_EVERY = 16

POSITIONS_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("location_status", T.StringType()),
        T.StructField("underway", T.BooleanType()),
    ]
)

# Distinct trip rows of a window: ``content`` and ``check`` are two hashes of the row.
CONTENT_SCHEMA = T.StructType(
    [
        T.StructField("partition_key", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("content", T.LongType()),
        T.StructField("check", T.LongType()),
        T.StructField("underway", T.BooleanType()),
        T.StructField("alert", T.BooleanType()),
    ]
)

LATE_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.StringType()),
        T.StructField("last_generated", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("seconds_late", T.LongType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


class Result(NamedTuple):
    """What a sink stores: its columns, and how rows of several batches become one set."""

    schema: T.StructType
    combine: Callable[[DataFrame], DataFrame]


_UPDATE = ["stop_id", "arrival", "departure"]
# Bits that tell which contents may be repeated, 64 in a row of a table small enough for every executor.
CONTENT_BITS = 26


def _first_landings(rows: DataFrame) -> DataFrame:
    """Each snapshot content once per feed, with its least ``received_at``.

    Most contents land once. Hashes alone tell which may have landed more often, and only
    those rows are brought together with their stop lists; all others stay where they are.
    """
    content, _ = content_hashes()
    slot = F.pmod("_content", F.lit(1 << CONTENT_BITS))
    repeated = rows.select(content).groupBy("_content").count().where("count > 1").select(slot.alias("_slot"))
    words = repeated.groupBy(F.shiftright("_slot", 6).alias("_word")).agg(F.expr("bit_or(shiftleft(1L, cast(_slot % 64 AS int)))").alias("_bits"))
    marked = rows.select("*", content).withColumn("_word", F.shiftright(slot, 6)).join(F.broadcast(words), "_word", "left")
    again = F.coalesce(F.getbit("_bits", (slot % 64).cast("int")) == 1, F.lit(False))
    columns = LANDING_SCHEMA.fieldNames()
    return marked.where(~again).select(*columns).unionByName(_combined_landings(marked.where(again)).select(*columns))


def _combined_landings(rows: DataFrame) -> DataFrame:
    """``_first_landings`` by grouping whole rows.

    They are brought together by trip in the order they came, with stop lists as plain
    arrays: neighbouring snapshots are much alike, so little crosses the network.
    """
    plain = [F.col(f"stop_time_updates.{c}").alias(f"_{c}") for c in _UPDATE]
    absent = F.transform("stop_time_updates", lambda u: u.isNull()).alias("_absent")
    keys = ["feed_id", "last_generated", *TRIP_COLUMNS, *(f"_{c}" for c in _UPDATE), "_absent"]
    flat = rows.select("received_at", "feed_id", "last_generated", *TRIP_COLUMNS, *plain, absent).repartition("trip_id")
    first = flat.groupBy(*keys).agg(F.min("received_at").alias("received_at"))
    update = lambda u: F.when(~u["_absent"], F.struct(*(u[f"_{c}"].alias(c) for c in _UPDATE)))
    updates = F.transform(F.arrays_zip(*(f"_{c}" for c in _UPDATE), "_absent"), update)
    return first.select("feed_id", "last_generated", "received_at", *TRIP_COLUMNS, updates.alias("stop_time_updates"))


def _polls(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*(c for c in LATE_SCHEMA.fieldNames() if c != "n_rows")).agg(F.sum("n_rows").alias("n_rows"))


WINDOW_ROWS = Result(CONTENT_SCHEMA, DataFrame.distinct)
FIRST_LANDINGS = Result(LANDING_SCHEMA, _first_landings)
LATE_POLLS = Result(LATE_SCHEMA, _polls)


def _start(
    stream: DataFrame,
    reduce: Callable[[DataFrame], DataFrame],
    result: Result,
    sink: str,
    checkpoint: str,
    processing_time: str | None,
    merge_every: int | None,
) -> StreamingQuery:
    """Write ``reduce`` of every micro-batch as one version of the sink and merge versions now and then."""

    def store(batch: DataFrame, batch_id: int) -> None:
        write_version(reduce(batch), sink, batch_id)
        if merge_every and (batch_id + 1) % merge_every == 0:
            merge_results(batch.sparkSession, sink, result)

    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def _settled(spark: SparkSession, sink: str, result: Result) -> DataFrame:
    return result.combine(read_versions(spark, sink, result.schema))


def merge_results(spark: SparkSession, sink: str, result: Result) -> bool:
    """Merge what several batches stored in ``sink``, which keeps the given ``result``; False if there was nothing to do.

    No reader's rows change, and a merge that stopped midway can simply be run again.
    """
    return merge_versions(spark, sink, result.schema, result.combine)


def current_positions_stream(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    feeds: Iterable[str] | None = DEFAULT_FEEDS,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    merge_every: int | None = MERGE_EVERY,
) -> StreamingQuery:
    """Maintain the newest known row of every trip as polls stream in.

    A batch stores, per trip, its maximum of (snapshot time, status, location, ...),
    and ``current_positions`` takes the maximum over batches: a late poll with an
    older snapshot never replaces a newer one, and ties resolve by the greatest
    status, then location.
    """

    def newest(batch: DataFrame) -> DataFrame:
        values = F.struct(
            F.col("last_generated").alias("updated_at"), "location_status", "location", "route_id", "direction", "underway"
        )
        return batch.groupBy("trip_id").agg(F.max(values).alias("_v"))

    stream = landing_stream(spark, landing, feeds, max_files_per_trigger)
    return _start(stream, newest, POSITIONS, sink, checkpoint, processing_time, merge_every)


_POSITION_VALUES = ["updated_at", "location_status", "location", "route_id", "direction", "underway"]

POSITION_VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("_v", T.StructType([POSITIONS_SCHEMA[c] for c in _POSITION_VALUES])),
    ]
)


POSITIONS = Result(POSITION_VERSIONS_SCHEMA, lambda rows: rows.groupBy("trip_id").agg(F.max("_v").alias("_v")))


def current_positions(spark: SparkSession, sink: str) -> DataFrame:
    """The current result of ``current_positions_stream``: per trip, its newest row over all batches."""
    newest = _settled(spark, sink, POSITIONS)
    return newest.select("trip_id", *[F.col("_v")[c].alias(c) for c in POSITIONS_SCHEMA.fieldNames() if c != "trip_id"])


def window_features_stream(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    feeds: Iterable[str] | None = DEFAULT_FEEDS,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    merge_every: int | None = MERGE_EVERY,
) -> StreamingQuery:
    """Per window and route: distinct trip rows, underway rows and alerted rows.

    A batch stores each distinct row once, as two hashes of its content with what
    the counts need; ``window_features`` drops what other batches repeat and counts.
    """

    empty = [F.col(c).isNull() for c in CONTENT_COLUMNS]  # a hash alone skips nulls

    def rows(batch: DataFrame) -> DataFrame:
        return batch.select(
            partition_key(floor_time("last_generated")).alias("partition_key"),
            "route_id",
            F.xxhash64(*CONTENT_COLUMNS, *empty).alias("content"),
            F.xxhash64(F.lit(1), *CONTENT_COLUMNS, *empty).alias("check"),
            F.col("underway").eqNullSafe(True).alias("underway"),
            F.col("has_delay_alert").eqNullSafe(True).alias("alert"),
        ).distinct()

    stream = landing_stream(spark, landing, feeds, max_files_per_trigger)
    return _start(stream, rows, WINDOW_ROWS, sink, checkpoint, processing_time, merge_every)


def window_features(spark: SparkSession, sink: str) -> DataFrame:
    """The current result of ``window_features_stream``."""
    rows = _settled(spark, sink, WINDOW_ROWS)
    return rows.groupBy("partition_key", "route_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("underway").alias("n_underway"),
        F.count_if("alert").alias("n_delay_alerts"),
    )


def dedup_landings_stream(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    feeds: Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    merge_every: int | None = MERGE_EVERY,
) -> StreamingQuery:
    """Collapse repeated landings of the same snapshot content into one row.

    Keyed by feed and snapshot content; the row keeps the least ``received_at``
    among its copies, first within each batch, then over all of them.
    """

    stream = landing_stream(spark, landing, feeds, max_files_per_trigger)
    return _start(stream, _first_landings, FIRST_LANDINGS, sink, checkpoint, processing_time, merge_every)


def deduplicated_landings(spark: SparkSession, sink: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The current result of ``dedup_landings_stream``: each snapshot content once.

    With ``columns``, only those trip columns follow the feed and the two times, and stop lists stay where they are stored.
    """
    if columns is None:
        return _settled(spark, sink, FIRST_LANDINGS).select("feed_id", "last_generated", "received_at", *TRIP_COLUMNS, "stop_time_updates")
    keys = ["feed_id", "last_generated", *columns]
    rows = read_versions(spark, sink, LANDING_SCHEMA).select(*keys, "received_at", *content_hashes())
    first = rows.groupBy(*keys, "_content", "_check").agg(F.min("received_at").alias("received_at"))
    return first.select("feed_id", "last_generated", "received_at", *columns)


def late_landings_stream(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    feeds: Iterable[str] | None = None,
    grace_seconds: int = 0,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    merge_every: int | None = MERGE_EVERY,
) -> StreamingQuery:
    """Flag polls landing at or after the end of their snapshot's window, as they land.

    The test is per row; a batch stores the flagged rows it saw of each poll, and
    ``quarantined_polls`` adds them up, as a poll's files may fall into several batches.
    """

    def late(batch: DataFrame) -> DataFrame:
        end = add_seconds(floor_time("last_generated"), WINDOW_SECONDS)
        flagged = batch.withColumn("_end", end).where(F.col("received_at") >= add_seconds(F.col("_end"), grace_seconds))
        counts = flagged.groupBy("feed_id", "last_generated", "received_at", "_end").agg(F.count(F.lit(1)).alias("n_rows"))
        return counts.select(
            "feed_id",
            "last_generated",
            "received_at",
            partition_key(add_seconds(F.col("_end"), -WINDOW_SECONDS)).alias("partition_key"),
            (F.col("received_at") - F.col("_end")).cast("long").alias("seconds_late"),
            "n_rows",
        )

    stream = landing_stream(spark, landing, feeds, max_files_per_trigger)
    return _start(stream, late, LATE_POLLS, sink, checkpoint, processing_time, merge_every)


def quarantined_polls(spark: SparkSession, sink: str) -> DataFrame:
    """The quarantine table written by ``late_landings_stream``."""
    return _settled(spark, sink, LATE_POLLS)
