"""Documents that share most of their word shingles, by prefix filters under several token orders.

Two sets whose Jaccard similarity reaches a threshold must share a token within a
short prefix of each, whatever order the tokens are put in. The first order puts
rare shingles first, so few documents meet in a token; two more orders, by hashes,
must agree before a pair is verified on the whole sets. Documents with equal sets are
compared once. A group of many near copies is first linked to its best connected
member, so only pairs that no link joins yet are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.common import stored
from headway.operators.components import connected_components

# Counters of shingles by hash: they only rank shingles by frequency, so clashes cost time, never links.
SLOT_BITS = 22
BLOCK_SLOTS = 1 << 16
# Texts that a task turns into sets at a time.
TEXTS = 1000
# Pairs whose texts a task compares at a time.
PAIRS = 200
# Bits that tell which documents are needed whole (8 MB for 2^26).
KEY_BITS = 26
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def shingle_sets(texts: pa.Array, shingle_words: int = 3) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of the word shingles of every text.

    A-Z are lower-cased; words are runs without ASCII white space. A text with fewer
    words than a shingle is one shingle; null or no words gives an empty set.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = lists.flatten().dictionary_encode()
    names = coded.dictionary.to_pylist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names))
    words = hashes[coded.indices.to_numpy(zero_copy_only=False)]
    filled = pc.not_equal(lists.flatten(), "").to_numpy(zero_copy_only=False)
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    sets = []
    for at, end in zip(np.r_[0, ends[:-1]], ends):
        own = words[at:end][filled[at:end]]
        size = min(shingle_words, len(own))
        if not size:
            sets.append(own)
            continue
        mixed = np.full(len(own) - size + 1, size, np.uint64)
        for i in range(size):
            mixed = (mixed ^ own[i : len(own) - size + 1 + i]) * np.uint64(_MIX[0])
            mixed ^= mixed >> np.uint64(32)
        sets.append(np.unique(mixed))
    return sets


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``TEXTS``, so that few sets are held at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            yield batch.slice(at, TEXTS)


def _slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, shingle_words: int, text_col: str) -> np.ndarray:
    """How many documents hold the shingles of each hash slot: a table of fixed size, summed over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in _parts(batches):
            np.add.at(counts, _slots(np.concatenate(shingle_sets(batch.column(0), shingle_words))), 1)
        yield from blocks(dict(enumerate(counts.reshape(-1, BLOCK_SLOTS))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(column.to_pylist() for column in batch.columns)):
                sums[block] = sums.get(block, 0) + np.frombuffer(zstandard.ZstdDecompressor().decompress(counts), np.int64)
        yield from blocks(sums)

    def blocks(counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        columns = [pa.array(list(counts), pa.int32()), pa.array([zstandard.ZstdCompressor(level=1).compress(c.tobytes()) for c in counts.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["block", "counts"])

    kind = "block int, counts binary"
    summed = docs.select(F.col(text_col).cast("string")).mapInArrow(count, kind).repartition("block").mapInArrow(add, kind)
    table = np.zeros(((1 << SLOT_BITS) // BLOCK_SLOTS, BLOCK_SLOTS), np.uint32)
    for row in summed.collect():  # a fixed number of slots
        table[row["block"]] = np.minimum(np.frombuffer(zstandard.ZstdDecompressor().decompress(row["counts"]), np.int64), 2**32 - 1)
    return table.reshape(-1)


def prefix_length(size: int, percent: int) -> int:
    """Tokens of a set of which a set at least ``percent`` percent similar must hold one, in any order."""
    return size - -(-percent * size // 100) + 1


def _sketches(shingle_words: int, percent: int, frequencies):
    """Task body: rows and texts in; set size, digest and the prefixes under three orders out."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequencies.value
        for batch in _parts(batches):
            sets = shingle_sets(batch.column(batch.num_columns - 1), shingle_words)
            prefixes = [[], [], []]
            for tokens in sets:
                length = prefix_length(len(tokens), percent) if len(tokens) else 0
                mixed = tokens * np.uint64(_MIX[1])
                rare = np.lexsort((mixed, counts[_slots(tokens)]))[:length]
                prefixes[0].append(tokens[rare].view(np.int64))
                for i, factor in ((1, _MIX[1]), (2, _MIX[2])):
                    order = np.sort((tokens ^ tokens >> np.uint64(29)) * np.uint64(factor))[:length]
                    prefixes[i].append((order >> np.uint64(16)).astype(np.uint32).view(np.int32))
            lists = []
            for found, kind in zip(prefixes, (pa.int64(), pa.int32(), pa.int32())):
                offsets = np.r_[0, np.cumsum([len(p) for p in found])].astype(np.int32)
                values = np.concatenate(found) if found else np.zeros(0, np.int64)
                lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind)))
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    *lists,
                ],
                ["id", "row_key", "n", "digest", "rare", "second", "third"],
            )

    return sketch


def _alike(left: str, right: str, percent: int) -> Column:
    """Whether two sets of these sizes that first meet at these places of their prefixes can be similar enough."""
    n, m, i, j = (F.col(f"{side}.{name}") for name in ("n", "at") for side in (left, right))
    shared = F.least(n - i, m - j)
    return ((100 + percent) * shared >= percent * (n + m)) & (100 * F.least(n, m) >= percent * F.greatest(n, m))


def _similar_pairs(shingle_words: int, percent: int):
    """Task body: pairs with both compressed texts in, those that are similar enough out."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAIRS):
                part = batch.slice(at, PAIRS)
                left, right, *packed = (column.to_pylist() for column in part.columns)
                texts = dict(zip(left, packed[0])) | dict(zip(right, packed[1]))
                unpack = zstandard.ZstdDecompressor().decompress
                sets = dict(zip(texts, shingle_sets(pa.array([unpack(text).decode() for text in texts.values()], pa.string()), shingle_words)))
                found = []
                for a, b in zip(left, right):
                    shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                    found.append(100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared))
                yield part.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    return verify


class _Verifier:
    """Checks pairs of sets: first by the other orders' prefixes, then on the whole sets."""

    def __init__(self, docs: DataFrame, rows: DataFrame, shingle_words: int, percent: int):
        self.docs, self.rows, self.shingle_words, self.percent = docs, rows, shingle_words, percent

    def links(self, pairs: DataFrame) -> DataFrame:
        """Those of the distinct pairs ``(a, b)`` that are similar enough."""
        side = lambda name: self.rows.select(F.col("row").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("second", "third")))
        near = pairs.join(side("a"), "a").join(side("b"), "b")
        near = stored(near.where(F.arrays_overlap("second_a", "second_b") & F.arrays_overlap("third_a", "third_b")).select("a", "b"))
        if near.isEmpty():
            return near
        wanted = near.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        wanted = stored(wanted.join(self.rows.select(F.col("row").alias("set"), "row_key", "digest"), "set"))
        # Pairs learn the digests of their sets, so that each text crosses the network once, by its digest, for both sides.
        whole = self._whole_texts(wanted)
        both = near
        for name in ("a", "b"):
            both = both.join(wanted.select(F.col("set").alias(name), F.col("digest").alias(f"digest_{name}")), name)
        for name in ("a", "b"):
            both = both.join(whole.select(F.col("digest").alias(f"digest_{name}"), F.col("packed").alias(f"packed_{name}")), f"digest_{name}")
        both = both.select("a", "b", "packed_a", "packed_b")
        return stored(both.mapInArrow(_similar_pairs(self.shingle_words, self.percent), "a long, b long"))

    def _whole_texts(self, wanted: DataFrame) -> DataFrame:
        """Compressed text of one document for each wanted set, by digest: a third of the size of its hashes.

        A bitmap of fixed size tells tasks which documents may be wanted, so that only
        those are shuffled, never all texts.
        """
        size, bits = self.shingle_words, 1 << KEY_BITS
        slot = F.pmod("row_key", F.lit(bits))
        bitmaps = wanted.groupBy(F.shiftright(slot, 15).alias("block")).agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit(32767))).alias("bits"))
        table = np.zeros((bits >> 15, 4096), np.uint8)
        for row in bitmaps.collect():  # 4096 bytes a block
            table[row["block"]] = np.frombuffer(row["bits"], np.uint8)
        shared = self.docs.sparkSession.sparkContext.broadcast(table.reshape(-1))

        def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _parts(batches):
                at = batch.column(0).to_numpy(zero_copy_only=False) % bits
                found = batch.filter(pa.array(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1))
                sets = shingle_sets(found.column(1), size)
                digests = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
                packer = zstandard.ZstdCompressor(level=3)
                packed = pa.array([packer.compress((text or "").encode()) for text in found.column(1).to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([digests, packed], ["digest", "packed"])

        return self.docs.select("row_key", "text").mapInArrow(texts, "digest binary, packed binary").dropDuplicates(["digest"])


def _pairs(left: DataFrame, right: DataFrame, percent: int, *conditions: Column) -> DataFrame:
    """Distinct pairs of sets that meet in a token and can be similar enough."""
    met = left.alias("x").join(right.alias("y"), F.col("x.token") == F.col("y.token"))
    for condition in (_alike("x", "y", percent), *conditions):
        met = met.where(condition)
    return met.select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b")).where("a < b").distinct()


def similar_documents(
    docs: DataFrame, shingle_words: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` percent or more.

    Output, one row per input row: the id column, ``n_shingles`` (size of the set of
    distinct shingles) and ``component_id`` (smallest id reachable over links, its own
    included). Texts without words are linked with nothing. A null id takes part; a group
    of null ids only has a null ``component_id``. Repeated rows stay.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"), F.col(text_col).cast("string").alias("text"))
    frequencies = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, shingle_words, text_col))
    kind = f"id {texts.schema['id'].dataType.simpleString()}, row_key long, n long, digest binary, rare array<long>, second array<int>, third array<int>"
    rows = texts.mapInArrow(_sketches(shingle_words, percent, frequencies), kind)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    # Equal sets are one set, named by the first row that has it.
    classes = stored(rows.where("n > 0").groupBy("digest").agg(F.min("row").alias("set"), F.min("id").alias("low")))
    sets = rows.select(F.col("row").alias("set"), "n", "rare").join(classes.select("set"), "set", "left_semi")
    verify = _Verifier(texts, rows, shingle_words, percent).links
    groups = connected_components(_links(stored(sets), verify, percent))
    classes = classes.join(groups, classes["set"] == groups["node"], "left").select(
        "digest", "low", F.coalesce("component", "set").alias("component")
    )
    lowest = classes.groupBy("component").agg(F.min("low").alias("component_id"))
    classes = stored(classes.join(lowest, "component").select("digest", "component_id"))
    named = rows.where("n > 0").join(classes, "digest").select("id", "n", "component_id")
    found = named.unionByName(rows.where("n = 0").select("id", "n", F.col("id").alias("component_id")))
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def _links(sets: DataFrame, verify: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links ``(a, b)`` between different sets that connect all that are similar enough."""
    tokens = sets.select("set", "n", F.posexplode("rare").alias("at", "token"))
    shared = stored(tokens.groupBy("token").agg(F.count("*").alias("met")).where("met > 1"))
    # Room left for tokens that only one of a pair holds; a pair needs room together.
    room = ((100 - percent) * F.col("n") - (100 + percent) * F.col("at")).alias("room")
    tokens = stored(tokens.join(shared, "token").select("token", "set", "n", "at", "met", room))
    # The set that meets most others leads each token: of many near copies, that is what they are copies of.
    fame = stored(tokens.groupBy("set").agg(F.sum("met").alias("fame")))
    leaders = tokens.join(fame, "set").groupBy("token").agg(F.max(F.struct("fame", "set", "n", "at")).alias("_first"))
    leaders = stored(leaders.select("token", "_first.set", "_first.n", "_first.at"))
    links = verify(_pairs(tokens, leaders, percent))
    groups = stored(connected_components(links))
    grouped = tokens.join(groups, tokens["set"] == groups["node"], "left").select(
        "token", "set", "n", "at", "room", F.coalesce("component", "set").alias("component")
    )
    grouped = stored(grouped)
    open_tokens = grouped.groupBy("token").agg(F.min("component").alias("_c"), F.max("component").alias("_d"), F.max("room").alias("_room"))
    open_tokens = stored(open_tokens.where("_c < _d").select("token", "_room"))
    rest = stored(grouped.join(open_tokens, "token").where(F.col("room") + F.col("_room") >= 0).drop("_room"))
    apart = (F.col("x.component") != F.col("y.component")) & (F.col("x.set") < F.col("y.set"))
    return links.unionByName(verify(_pairs(rest, rest, percent, apart)))
