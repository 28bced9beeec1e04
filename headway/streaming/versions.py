"""A sink for streaming results that stays quick to read however many micro-batches wrote to it.

Each micro-batch writes its rows into a folder ``batch_id=<n>`` of its own; a retried
batch takes the same files and so writes the same rows again. ``merge_versions`` combines
neighbouring folders into one, ``merged=<first>-<last>.<attempt>``, whose name says which
batches it stands for. Readers take the widest complete folders, so a merge changes
nothing for them, and one that stopped midway is never seen. Nothing is deleted:
a query that started earlier goes on reading the folders it found. ``replaced_versions``
lists those that new readers no longer need, for the storage's own clean-up.

A sink belongs to one checkpoint: batches of another one would reuse its numbers.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from headway.sinks.folders import folder_bytes, is_complete, named_folders

_BATCH, _MERGED = "batch_id=", "merged="


class Version(NamedTuple):
    """A folder with the rows of the batches ``first`` to ``last``."""

    last: int
    first: int
    path: str


def write_version(batch: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows of one micro-batch."""
    batch.write.mode("overwrite").parquet(os.path.join(path, f"{_BATCH}{batch_id}"))


def _versions(spark: SparkSession, path: str) -> list[Version]:
    """All folders, complete or not: the newest first, of those that end alike the widest first."""
    found = [Version(int(n), int(n), os.path.join(path, _BATCH + n)) for n in named_folders(spark, path, _BATCH)]
    for name in named_folders(spark, path, _MERGED):
        first, last = name.split(".")[0].split("-")
        found.append(Version(int(last), int(first), os.path.join(path, _MERGED + name)))
    return sorted(found, key=lambda v: (-v.last, v.first, v.path))


def live_versions(spark: SparkSession, path: str) -> list[Version]:
    """The fewest complete folders that hold every batch once, newest first."""
    live: list[Version] = []
    for version in _versions(spark, path):
        if (not live or version.last < live[-1].first) and is_complete(spark, version.path):
            live.append(version)
    return live


def replaced_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders whose batches a merged folder holds too; only queries that began before the merge read them."""
    live = live_versions(spark, path)
    held = lambda v: any(w.first <= v.first and v.last <= w.last and w.path != v.path for w in live)
    return [version.path for version in _versions(spark, path) if held(version)]


def read_versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored rows of all batches; empty if no batch has written yet."""
    return _read(spark, live_versions(spark, path), schema)


def _read(spark: SparkSession, versions: list[Version], schema: T.StructType) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(version.path for version in versions))


def merge_versions(spark: SparkSession, path: str, schema: T.StructType, combine: Callable[[DataFrame], DataFrame]) -> bool:
    """Combine the newest folders into one; returns whether there was anything to merge.

    ``combine`` reduces rows of several batches to the rows that stand for them. Going back
    from the newest folder, everything up to the oldest one that is no larger than all newer
    ones together joins in. So the folders left at least double in size from one to the next: there are
    few of them, together they are at most about twice the oldest, and a row is rewritten
    only each time that its folder doubles. One merge may run at a time.
    """
    live = live_versions(spark, path)
    sizes = [folder_bytes(spark, version.path) for version in live]
    taken = live[: max((i + 1 for i in range(len(live)) if sizes[i] <= sum(sizes[:i])), default=0)]
    if len(taken) < 2:
        return False
    name = f"{_MERGED}{taken[-1].first}-{taken[0].last}.{uuid.uuid4().hex}"
    combine(_read(spark, taken, schema)).write.parquet(os.path.join(path, name))
    return True
