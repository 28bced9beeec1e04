"""Centroid clustering of vectors in whole numbers.

Components are turned into integers, so distances and means are exact and a rerun
gives the same clusters. Every round compares each vector with all centroids, which
the plan holds as literal arrays, and sums the components of each cluster before the
shuffle. Only the centroids and a few sums reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.common import stored

# Components are held to this size, so that squared distances of thousands of them fit into 64 bits.
LARGEST = 1 << 25
LARGEST_SUM = (1 << 63) - 1


def whole_vectors(vectors: DataFrame, components: int, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Vectors as integers ``floor(scale * x)``: the id as ``id``, and ``v``.

    Vectors that are null, have another number of components or hold a null, an
    infinity or no number take no part. Integers beyond ``LARGEST`` become ``LARGEST``.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    held = given.where((F.size("v") == components) & F.forall("v", finite))
    whole = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x * float(scale)))
    return held.select("id", F.transform("v", lambda x: F.floor(whole(x)).cast("long")).alias("v"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> list[list[int]]:
    """The ``count`` vectors with the smallest SHA-256 of ``seed:id`` (all, if there are fewer)."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return [row["v"] for row in vectors.select(drawn.alias("draw"), "v").orderBy("draw", "v").limit(count).collect()]


def nearest_centroid(vector: Column, centroids: Sequence[Sequence[int]]) -> Column:
    """Struct of ``distance`` (squared) and ``cluster`` of the nearest centroid; ties go to the smaller number."""

    def distance(centroid: Sequence[int]) -> Column:
        literal = F.expr(f"array({', '.join(f'{x}L' for x in centroid)})")
        squares = F.zip_with(vector, literal, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    return F.array_min(F.array(*(F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids))))


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Centroids after one round: the mean of each cluster, rounded down; empty clusters keep theirs."""
    components = len(centroids[0])
    sums = [F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(components)]
    assigned = vectors.select("v", nearest_centroid(F.col("v"), centroids)["cluster"].alias("cluster"))
    moved = list(centroids)
    for row in assigned.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        moved[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(components)]
    return moved


def clustered(
    vectors: DataFrame,
    count: int = 16,
    components: int = 64,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster of every vector after ``rounds`` rounds.

    Output, one row per vector that takes part (see ``whole_vectors``): the id column,
    ``cluster``, ``distance`` (squared, to the final centroid), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and ``centroid_sha256``.
    Repeated rows count each time; null ids take part. No vectors give no rows.
    """
    whole = whole_vectors(vectors, components, scale, id_col, vector_col)
    centroids = first_centroids(whole, count, seed)
    if not centroids:
        kinds = {"cluster": "int", "distance": "long", "cluster_inertia": "long", "inertia": "long", "centroid_sha256": "string"}
        return whole.limit(0).select(F.col("id").alias(id_col), *(F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()))
    for _ in range(rounds):
        centroids = moved_centroids(whole, centroids)
    found = whole.select("id", nearest_centroid(F.col("v"), centroids).alias("near"))
    found = stored(found.select("id", "near.cluster", "near.distance"))
    sums = {row["cluster"]: int(row["total"]) for row in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(19,0)")).alias("total")).collect()}
    held = lambda total: min(total, LARGEST_SUM)
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    of_cluster = found.sparkSession.createDataFrame(
        [(i, held(total), held(sum(sums.values())), digest(centroids[i])) for i, total in sums.items()],
        T.StructType.fromDDL("cluster int, cluster_inertia long, inertia long, centroid_sha256 string"),
    )
    joined = found.join(F.broadcast(of_cluster), "cluster")  # one row per cluster
    return joined.select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
