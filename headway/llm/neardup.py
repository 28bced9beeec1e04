"""Near copies of documents by SimHash fingerprints.

A fingerprint has 64 bits; bit *i* is set when more than half of the hashes of
the text's word shingles have it set. Documents whose fingerprints differ in few
bits are near copies. Links are found exactly: the 64 bits are cut into blocks,
and two fingerprints within the distance agree on at least two of them, so each
pair of blocks serves as a bucket key. Inside a bucket, fingerprints are stored
as vertical bit planes, 64 of them to a machine word, and carry-save counters add
up the distances of a whole word of candidates at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.common import checkpointed
from headway.operators.components import connected_components

HASH_SEED = 42
LANES = 64
# Members of one bucket that a task compares with each other at most; larger
# buckets are cut into parts and every pair of parts becomes its own bucket.
BUCKET_PART = 1024
# Rows a task holds and compares at a time.
CHUNK_ROWS = 50_000
PAIRS = 4_000_000


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """Fingerprint of one text as an unsigned 64-bit number.

    A-Z are lower-cased; words are runs without ASCII white space. A text with
    fewer words than a shingle is one shingle; null or no words gives 0.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        part = hashes[at : at + 8192].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int = 4) -> Column:
    """``simhash`` of a text column as a (signed) long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return fingerprints(text.cast("string"))


def bucket_keys(fingerprint: Column, max_distance: int = 4) -> Column:
    """Array of bucket keys; fingerprints within ``max_distance`` bits share at least one.

    With ``max_distance + 2`` blocks, at least two blocks of such a pair are equal.
    """
    blocks = max_distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [
        F.shiftrightunsigned(fingerprint, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))
        for lo, hi in zip(edges, edges[1:])
    ]
    return F.array(*(F.xxhash64(F.lit(i), F.lit(j), parts[i], parts[j]) for i, j in combinations(range(blocks), 2)))


def _full_add(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry-save adder: per bit, the sum and the carry of three inputs."""
    either = a ^ b
    return either ^ c, (a & b) | (either & c)


def close_lanes(planes: np.ndarray, queries: np.ndarray, max_distance: int) -> np.ndarray:
    """For each pair of a block and a query, the lanes within ``max_distance`` bits of the query.

    ``planes[p, i]`` holds bit *i* of the block's 64 members, one per lane;
    ``queries[p]`` is a fingerprint. Distances are kept as vertical counters.
    After every eighth plane, blocks whose lanes all exceed the distance are dropped.
    """
    width = max(1, int(max_distance).bit_length())
    found = np.zeros(len(queries), np.uint64)
    alive = np.arange(len(queries))
    counters = [np.zeros(len(queries), np.uint64) for _ in range(width)]
    over = np.zeros(len(queries), np.uint64)
    for start in range(0, 64, 8):
        bits = (queries[alive, None] >> np.arange(start, start + 8, dtype=np.uint64)) & np.uint64(1)
        differs = planes[alive, start : start + 8] ^ (np.uint64(0) - bits)
        d = [differs[:, i] for i in range(8)]
        # Eight differences become one sum of weight 1, 2 and 4 each, and one carry of weight 8.
        s1, c1 = _full_add(d[0], d[1], d[2])
        s2, c2 = _full_add(d[3], d[4], d[5])
        s3, c3 = _full_add(d[6], d[7], s1)
        ones, c4 = s2 ^ s3, s2 & s3
        t1, e1 = _full_add(c1, c2, c3)
        twos, e2 = t1 ^ c4, t1 & c4
        added = [ones, twos, e1 ^ e2, e1 & e2]
        carry = np.zeros(len(alive), np.uint64)
        for i in range(max(width, 4)):
            if i < width:
                counters[i], carry = _full_add(counters[i], added[i] if i < 4 else np.uint64(0), carry)
            else:
                over = over | added[i]
        over = over | carry
        beyond = over | _greater(counters, max_distance)
        keep = beyond != np.uint64(0xFFFFFFFFFFFFFFFF)
        if start == 56:
            found[alive] = ~beyond
        elif not keep.all():
            alive, over = alive[keep], over[keep]
            counters = [c[keep] for c in counters]
        if not len(alive):
            break
    return found


def _greater(counters: list[np.ndarray], limit: int) -> np.ndarray:
    """Lanes whose vertical counter exceeds ``limit``."""
    greater = np.zeros_like(counters[0])
    equal = ~greater
    for i in reversed(range(len(counters))):
        if limit >> i & 1:
            equal = equal & counters[i]
        else:
            greater, equal = greater | (equal & counters[i]), equal & ~counters[i]
    return greater


def links_within(bucket: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``max_distance`` bits inside each bucket.

    ``bucket`` is sorted and both arrays run in parallel. Each member that is
    linked gets one link, to the smallest member of its component in the
    bucket, so a bucket of *n* gives fewer than *n* links.
    """
    start = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[start, len(bucket)])
    row, where = np.repeat(start, sizes), np.arange(len(bucket))
    place = where - row
    # Blocks of 64 lanes, none shared by two buckets; empty lanes are masked below.
    per_run = -(-sizes // LANES)
    first_block = np.cumsum(per_run) - per_run
    block = np.repeat(first_block, sizes) + place // LANES
    bits = np.zeros((int(per_run.sum()), LANES, 8), np.uint8)
    bits[block, place % LANES] = prints.view(np.uint8).reshape(-1, 8)
    planes = np.empty((len(bits), 64), np.uint64)
    for at in range(0, len(bits), 1024):
        part = np.unpackbits(bits[at : at + 1024], axis=2, bitorder="little")
        packed = np.packbits(part.transpose(0, 2, 1), axis=2, bitorder="little")
        planes[at : at + 1024] = np.ascontiguousarray(packed).view(np.uint64)[:, :, 0]
    in_block = np.bincount(block, minlength=len(bits))
    # Every member meets its own block and the later ones of its bucket.
    left = np.repeat(first_block + per_run, sizes) - block
    label, pairs_a, pairs_b = where.copy(), [], []
    member = np.repeat(where, left)
    other = np.repeat(block - (np.cumsum(left) - left), left) + np.arange(len(member))
    for at in range(0, len(member), 1 << 14):
        m, o = member[at : at + (1 << 14)], other[at : at + (1 << 14)]
        hits = close_lanes(planes[o], prints[m], max_distance)
        lanes = np.unpackbits(hits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        p, lane = np.nonzero(lanes & (np.arange(LANES) < in_block[o, None]))
        a, b = m[p], row[m[p]] + (o[p] - first_block[np.searchsorted(start, row[m[p]])]) * LANES + lane
        pairs_a.append(a[a < b])
        pairs_b.append(b[a < b])
    a, b = np.concatenate(pairs_a), np.concatenate(pairs_b)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            break
    linked = label != where
    return prints[linked], prints[label[linked]]


def _search(max_distance: int):
    """Task body: rows sorted by bucket in, links out; only whole buckets are compared."""

    def compare(frames: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]
        bucket, part = rows["bucket"].to_numpy(), rows["parts"].to_numpy()
        prints = rows["fp"].to_numpy().view(np.uint64)
        run = np.cumsum(np.r_[0, (bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1])])
        sizes = np.bincount(run)
        # Whole buckets at a time, as many as give PAIRS pairs at most (or one bucket).
        turn = (np.cumsum(sizes.astype(np.int64) ** 2) // PAIRS)[run]
        turn[sizes[run] == 1] = -1
        found = [pd.DataFrame({"a": [], "b": []}, dtype=np.int64)]
        for i in np.unique(turn[turn >= 0]):
            a, b = links_within(run[turn == i], prints[turn == i], max_distance)
            found.append(pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)}))
        return pd.concat(found, ignore_index=True).drop_duplicates()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            held.append(batch)
            if sum(map(len, held)) < CHUNK_ROWS:
                continue
            rows = pd.concat(held, ignore_index=True)
            last = (rows["bucket"] == rows["bucket"].iat[-1]) & (rows["parts"] == rows["parts"].iat[-1])
            if not last.all():
                yield compare([rows[~last]])
            held = [rows[last]]
        if held:
            yield compare(held)

    return search


def fingerprint_links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` within ``max_distance`` bits.

    A bucket that holds more than ``BUCKET_PART`` fingerprints is cut into parts by
    a hash, and each pair of parts is compared by its own task: no bucket is
    truncated and none lands in one task.
    """
    keyed = prints.select("fp", F.explode(bucket_keys(F.col("fp"), max_distance)).alias("bucket"))
    crowded = keyed.groupBy("bucket").count().where(F.col("count") > BUCKET_PART)
    crowded = checkpointed(crowded.select("bucket", F.ceil(F.col("count") / BUCKET_PART).alias("n")))
    keyed = keyed.join(crowded, "bucket", "left")
    own = F.pmod(F.xxhash64("fp", F.lit(7)), F.col("n"))
    met = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("n") - 1), lambda i: F.least(own, i) * F.col("n") + F.greatest(own, i)
    )
    keyed = keyed.select("bucket", "fp", F.explode(F.coalesce(met, F.array(F.lit(0).cast("long")))).alias("parts"))
    keyed = keyed.repartition("bucket", "parts").sortWithinPartitions("bucket", "parts")
    return keyed.mapInPandas(_search(max_distance), "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint and group of near copies of every document.

    Output, one row per input row: the id column, ``fingerprint`` (16 hex
    digits), ``component_id`` (smallest id reachable over links, its own
    included), ``component`` (a number naming the group) and ``row_key`` (a hash
    of id and text, for joining back). Null and empty texts have fingerprint
    zero and are linked like others. A null id takes part; a group of null ids
    only has a null ``component_id``. Repeated rows stay. Equal fingerprints are
    compared once, however many documents share them.
    """
    narrow = checkpointed(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"),
            fingerprint_column(F.col(text_col), shingle_words).alias("fp"),
        )
    )
    classes = checkpointed(narrow.groupBy("fp").agg(F.min("id").alias("low")))
    groups = connected_components(fingerprint_links(classes.select("fp"), max_distance))
    classes = classes.join(groups, classes["fp"] == groups["node"], "left").select(
        "fp", "low", F.coalesce("component", "fp").alias("component")
    )
    lowest = classes.groupBy("component").agg(F.min("low").alias("component_id"))
    classes = checkpointed(classes.select("fp", "component").join(lowest, "component"))
    return narrow.join(classes, "fp").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        "component_id",
        "component",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of every group of near copies: the one with the smallest id.

    Exact repeats of that row are dropped too. All columns are kept as they are.
    """
    found = near_duplicates(docs, shingle_words, max_distance, id_col, text_col)
    first = found.where(F.col(id_col).eqNullSafe(F.col("component_id")))
    kept = checkpointed(first.groupBy("component").agg(F.min("row_key").alias("_row_key")).select("_row_key"))
    keyed = docs.select(F.struct(*docs.columns).alias("_row"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("_row_key"))
    return keyed.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select("_row.*")
