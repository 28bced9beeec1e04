"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.sinks.folders import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as rows ``(a long, b long)``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Both are a
    minimum per node, combined before the shuffle, and a join back to the links,
    so a node with very many links is split like any skewed join. The number of
    rounds grows with the logarithm of the longest chain. Each round is
    written to the checkpoint folder.

    Output ``node long, component long``: one row per linked node, with the
    smallest node of its component. No links give no rows.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Written first: only then can the join split a node with very many links.
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.where("a <> b").distinct())
        least = stored(large.groupBy("a").agg(F.min("b").alias("low")))
        small = large.join(least, "a")
        small = small.select(F.inline(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
        edges = stored(small.where("a <> b").distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the links: equal when a round changed nothing."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
