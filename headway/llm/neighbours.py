"""Nearest neighbours by cosine, with a vantage-point tree per shard of the vectors.

On unit vectors the Euclidean distance orders like the cosine and obeys the triangle
inequality, so a subtree can be skipped when the query's distance to its vantage
point shows that nothing inside can be near enough. Multiplying that lower bound by a
factor above one skips more and makes the search approximate; one is exact.

Vectors are dealt to shards by their nearest pivot. A query first searches one shard of
its own pivot; the distances found there tell, by the same rule, which pivots it can skip.
Each tree is built once, and the queries sent to it stream past.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.common import stored

LEAF = 64
SHARD_ROWS = 20_000
# Pivots are a sample of this size at most; the shards of one pivot grow in number with the data.
PIVOTS = 256
# Slack against rounding when distances are compared: the root of a rounding error near zero.
_SLACK = 1e-7


@dataclass
class Node:
    """A subtree over ``rows[start:end]``; leaves have no vantage point."""

    start: int
    end: int
    vantage: int = -1
    near: "Node | None" = None
    far: "Node | None" = None
    near_most: float = 0.0
    far_least: float = 0.0


class VantageTree:
    """Vantage-point tree over unit vectors. Halves are equal in size, also among equal vectors."""

    def __init__(self, units: np.ndarray, seed: int = 3):
        self.units, self.rows = units, np.arange(len(units))
        self._rng = np.random.default_rng(seed)
        self.root = Node(0, len(units))
        todo = [self.root]
        while todo:
            todo += self._split(todo.pop())

    def _split(self, node: Node) -> list[Node]:
        rows = self.rows[node.start : node.end]
        if len(rows) <= LEAF:
            return []
        node.vantage = int(rows[self._rng.integers(len(rows))])
        distance = _distances(self.units[node.vantage][None], self.units[rows])[0]
        order = np.argsort(distance, kind="stable")
        self.rows[node.start : node.end] = rows[order]
        half = len(rows) // 2
        node.near_most, node.far_least = distance[order[half - 1]], distance[order[half]]
        node.near, node.far = Node(node.start, node.start + half), Node(node.start + half, node.end)
        return [node.near, node.far]

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, count: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of the ``count`` nearest of each query; -1 where there are fewer.

        ``ids`` names the tree's vectors; a query never finds its ``own`` id. Equal
        distances go to the smaller id.
        """
        best = np.full((len(queries), count), -1)
        reach = np.full((len(queries), count), np.inf)
        home = np.full(len(queries), -1)

        def look(node: Node, who: np.ndarray) -> None:
            rows = self.rows[node.start : node.end]
            distance = _distances(queries[who], self.units[rows])
            distance[ids[rows][None] == own[who, None]] = np.inf
            distance = np.concatenate([reach[who], distance], axis=1)
            found = np.concatenate([best[who], np.broadcast_to(rows, (len(who), len(rows)))], axis=1)
            found[np.isinf(distance)] = -1
            order = np.lexsort((ids[found], np.round(distance * distance, 12)), axis=1)[:, :count]
            reach[who] = np.take_along_axis(distance, order, axis=1)
            best[who] = np.take_along_axis(found, order, axis=1)

        # Each query first visits the leaf it would lie in, for a first bound.
        todo = [(self.root, np.arange(len(queries)))]
        while todo:
            node, who = todo.pop()
            if not len(who) or node.start == node.end:
                continue
            if node.near is None:
                home[who] = node.start
                look(node, who)
                continue
            inner = _distances(queries[who], self.units[node.vantage][None])[:, 0] <= node.near_most
            todo += [(node.near, who[inner]), (node.far, who[~inner])]
        todo = [(self.root, np.arange(len(queries)))]
        while todo:
            node, who = todo.pop()
            if not len(who):
                continue
            if node.near is None:
                who = who[home[who] != node.start]
                if len(who):
                    look(node, who)
                continue
            distance = _distances(queries[who], self.units[node.vantage][None])[:, 0]
            limit = reach[who, -1] + _SLACK
            todo.append((node.far, who[factor * (node.far_least - distance) <= limit]))
            todo.append((node.near, who[factor * (distance - node.near_most) <= limit]))
        return best, reach


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null, all parts finite, not all zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one; dividing by the largest part first keeps very small and large ones exact."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _runs(batch: pa.RecordBatch, keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Stretches of rows with equal whole-number keys."""
    codes = np.stack([batch[key].to_numpy(zero_copy_only=False) for key in keys], axis=1)
    cuts = [0, *(np.flatnonzero((codes[1:] != codes[:-1]).any(axis=1)) + 1), len(codes)]
    for start, end in zip(cuts, cuts[1:]):
        if start < end:
            yield tuple(codes[start].tolist()), batch.slice(start, end - start)


class _Pivots:
    """A bounded sample of vectors, by length, that says which shards a vector belongs to or may skip."""

    def __init__(self, rows: list):
        self.places: dict[int, list[int]] = {}
        for place, row in enumerate(rows):
            self.places.setdefault(len(row["vector"]), []).append(place)
        self.units = {size: _units(np.array([rows[i]["vector"] for i in places], float)) for size, places in self.places.items()}

    def nearest(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds each vector's pivot (-1 if none has its length) and the distance to it."""
        for batch in batches:
            pivot, away = np.full(batch.num_rows, -1, np.int32), np.zeros(batch.num_rows)
            sizes = batch["size"].to_numpy()
            for size in self.places.keys() & set(sizes.tolist()):
                rows = np.flatnonzero(sizes == size)
                distance = _distances(_units(_matrix(batch["vector"].take(pa.array(rows)), size)), self.units[size])
                pivot[rows], away[rows] = np.array(self.places[size])[distance.argmin(axis=1)], distance.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot), pa.array(away)], [*batch.schema.names, "pivot", "away"])

    def within(self, units: np.ndarray, reach: np.ndarray, ring: dict[int, tuple[float, float]], factor: float) -> list[list[int]]:
        """Pivots whose vectors, at distances ``ring`` from them, can lie within ``reach`` of each query."""
        size = units.shape[1]
        if size not in self.places:
            return [[-1]] * len(units)
        places = np.array([i for i in self.places[size] if i in ring], np.int64)
        if not len(places):
            return [[]] * len(units)
        distance = _distances(units, self.units[size][np.searchsorted(self.places[size], places)])
        least, most = np.array([ring[i] for i in places]).T
        gap = np.maximum(distance - most, least - distance)
        return [places[row].tolist() for row in factor * gap <= reach[:, None] + _SLACK]


def _visits(count: int, factor: float, answer):
    """Task body: shards in, each with its vectors before its queries; ``answer`` says what becomes of the queries."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, tree = None, [], None
        for batch in batches:
            for (*key, asked), part in _runs(batch, ["size", "pivot", "part", "asked"]):
                if key != shard:
                    shard, held, tree = key, [], None
                ids, vectors = part["id"].to_numpy(), _matrix(part["vector"], key[0])
                if not asked:
                    held.append((ids, vectors))
                    continue
                if tree is None and held:
                    held = [np.concatenate(parts) for parts in zip(*held)]
                    tree = VantageTree(_units(held[1]))
                units = _units(vectors)
                if tree is None:
                    rows, reach = np.full((len(ids), count), -1), np.full((len(ids), count), np.inf)
                else:
                    rows, reach = tree.search(units, ids, held[0], count, factor)
                yield answer(part, vectors, units, rows, reach, *(held or (ids[:0], vectors[:0])))

    return visit


def _scores(part, vectors, units, rows, reach, ids, held) -> pa.RecordBatch:
    """Neighbours found, with the cosine of the original vectors."""
    query, place = np.nonzero(rows >= 0)
    row = rows[query, place]
    scale = lambda v: v / np.abs(v).max(axis=1, keepdims=True)
    a, b = scale(vectors[query]), scale(held[row])
    score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
    return pa.RecordBatch.from_arrays([part["id"].take(pa.array(query)), pa.array(ids[row], pa.int64()), pa.array(score)], ["query_id", "id", "score"])


def nearest(
    vectors: DataFrame, queries: DataFrame, count: int = 5, factor: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``count`` nearest vectors of each query, by cosine.

    Output: ``query_id``, ``rank`` (from 1), the id column and ``score`` (the cosine, in
    double precision). Ties go to the smaller id; a query never finds its own id.
    Vectors without a direction (see ``usable``) and null ids take no part;
    rows that repeat an id and its vector count once; vectors of different
    length are never compared. Every vector is indexed. A pivot with many vectors, equal
    ones included, has several shards of about ``SHARD_ROWS`` rows, drawn by a hash.
    """
    single = isinstance(vectors.schema[vector_col].dataType.elementType, T.FloatType)
    kind = "array<float>" if single else "array<double>"

    def clean(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("vector"))
        df = df.where(F.col("id").isNotNull() & usable(F.col("vector"))).dropDuplicates(["id", "vector"])
        return df.withColumn("size", F.size("vector"))

    base = stored(clean(vectors))
    # One pivot for every full shard, up to the bound: more would only send queries to more places.
    pivots = _Pivots(base.orderBy(F.xxhash64("id"), "id").limit(min(PIVOTS, -(-base.count() // SHARD_ROWS))).collect())
    columns = f"id long, vector {kind}, size int"
    place = lambda df: df.mapInArrow(pivots.nearest, f"{columns}, pivot int, away double")
    base = stored(place(base))
    shards = base.groupBy("size", "pivot").agg(F.count("*").alias("n"), F.min("away").alias("least"), F.max("away").alias("most"))
    shards = stored(shards.select("size", "pivot", "least", "most", F.ceil(F.col("n") / SHARD_ROWS).cast("int").alias("parts")))
    ring = {row["pivot"]: (row["least"], row["most"]) for row in shards.where("pivot >= 0").collect()}  # one row a pivot

    keys, parts = ["size", "pivot", "part"], shards.select("size", "pivot", "parts")
    one_part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).cast("int").alias("part")
    row = lambda part, asked: ("size", "pivot", part, F.lit(asked).alias("asked"), "id", "vector")
    base = base.join(parts, ["size", "pivot"]).select(*row(one_part, 0))

    def visited(asked: DataFrame, answer, schema: str) -> DataFrame:
        rows = base.unionByName(asked).repartition(*keys).sortWithinPartitions(*keys, "asked", "id")
        return rows.mapInArrow(_visits(count, factor, answer), schema)

    def routes(part, vectors, units, rows, reach, ids, held) -> pa.RecordBatch:
        found = pa.array(pivots.within(units, reach[:, -1], ring, factor), pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([part["id"], part["vector"], part["size"], found], ["id", "vector", "size", "pivots"])

    home = stored(place(clean(queries)).join(parts, ["size", "pivot"], "left").select(*row(one_part, 1)))
    asked = stored(visited(home, routes, f"{columns}, pivots array<int>")).withColumn("pivot", F.explode("pivots"))
    asked = asked.join(parts, ["size", "pivot"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = visited(asked.select(*row("part", 1)), _scores, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.round("score", 12).desc(), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
