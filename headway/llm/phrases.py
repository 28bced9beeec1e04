"""Collocations: phrases whose words occur together more often than their parts suggest.

Tasks count the phrases of a chunk of text as pointers into it: a phrase is the
first words of a suffix. The counts are routed by the phrase's words, so that all
counts of a phrase meet in one bucket, and a multikey three-way quicksort divides
each bucket by first word, then second, and so on. What remains equal to the last
word is one phrase, and its weight is the count; partitions too light to hold a
frequent phrase are abandoned unsorted. Scores follow from joins of the frequent
phrases with their own parts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.common import stored

UNKNOWN_LANGUAGE = "und"
# Text that a task counts at a time, and text whose phrases share a bucket on average.
CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
LEAST_BUCKETS = 64
# Phrases that a bucket sorts at a time.
SORTED_ROWS = 1 << 19
# Parts in which the best phrases of a language are first sought.
TOP_PARTS = 256
_BREAKS = "[.,;:!?\n\x0b\x0c\r]"


def equal_partitions(keys: Sequence[np.ndarray], weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multikey three-way quicksort of rows given as one array per key.

    Returns the order of the rows and the start and end, in that order, of every
    partition equal in all keys that weighs ``least`` or more. All partitions of a
    key are divided at the same time, each by the key of its middle row into less,
    equal and greater; lighter ones are dropped wherever they appear.
    """
    order = np.arange(len(weights), dtype=np.int32 if len(weights) < 1 << 31 else np.int64)
    starts, ends = np.array([0]), np.array([len(weights)])
    for key in keys:
        done = [(starts[:0], ends[:0])]
        while len(starts):
            size = ends - starts
            first = np.cumsum(size) - size
            number = np.repeat(np.arange(len(size)), size)
            at = np.arange(len(number)) + (starts - first)[number]
            rows = order[at]
            values = key[rows]
            pivot = values[first + size // 2][number]
            side = 3 * number + (values >= pivot) + (values > pivot)
            counts = np.bincount(side, minlength=3 * len(size))
            weight = np.bincount(side, weights[rows], minlength=3 * len(size))
            place = np.empty(len(rows), np.int64)
            begin = np.cumsum(counts) - counts
            for i in range(3):
                chosen = np.flatnonzero(side % 3 == i)
                rank = np.arange(len(chosen)) - (np.cumsum(counts[i::3]) - counts[i::3])[number[chosen]]
                place[chosen] = begin[side[chosen]] + rank
            order[at[place]] = rows
            low = np.repeat(starts - first, 3) + begin
            high = low + counts
            heavy = (weight >= least) & (counts > 0)
            equal = np.arange(len(low)) % 3 == 1
            done.append((low[heavy & equal], high[heavy & equal]))
            starts, ends = low[heavy & ~equal], high[heavy & ~equal]
        starts, ends = (np.concatenate(found) for found in zip(*done))
    return order, starts, ends


def _word_ids(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words of all texts as numbers, -1 where a piece ends, and the list of words they stand for."""
    closed = pc.binary_join_element_wise(pc.ascii_lower(texts), pa.scalar("."), pa.scalar(""))
    words = pc.ascii_split_whitespace(pc.replace_substring_regex(closed, _BREAKS, " . ")).flatten()
    coded = words.filter(pc.not_equal(words, "")).dictionary_encode()
    ids = coded.indices.to_numpy(zero_copy_only=False).astype(np.int32)
    ids[ids == pc.index(coded.dictionary, ".").as_py()] = -1
    return ids, coded.dictionary


def _chunk_phrases(ids: np.ndarray, max_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases, one row of ``max_words`` ids each (-1 after the last word), and their counts.

    The row of -1 only counts all words.
    """
    after = np.full((max_words, len(ids)), -1, np.int32)
    after[0] = ids
    for i in range(1, max_words):
        after[i, :-i or None] = np.where(after[i - 1, : len(ids) - i] >= 0, ids[i:], -1)[: len(ids) - i]
    rows, counts = [np.full((1, max_words), -1, np.int32)], [np.array([(ids >= 0).sum()])]
    for size in range(1, max_words + 1):
        names = [f"w{i}" for i in range(size)]
        here = after[size - 1] >= 0
        found = pa.table({n: after[i, here] for i, n in enumerate(names)}).group_by(names, use_threads=False).aggregate([([], "count_all")])
        part = np.full((len(found), max_words), -1, np.int32)
        for i, name in enumerate(names):
            part[:, i] = found[name].to_numpy()
        rows.append(part)
        counts.append(found["count_all"].to_numpy())
    return np.concatenate(rows), np.concatenate(counts)


def packed_rows(rows: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Rows of word numbers (from -1) and their counts, sorted and compressed column by column."""
    order = np.lexsort(rows.T[::-1])
    columns = np.ascontiguousarray(rows[order].T) + 1
    pack = zstandard.ZstdCompressor(level=1).compress
    return tuple(pack(bytes([kind.itemsize]) + values.astype(kind).tobytes()) for values in (columns, counts[order]) for kind in [np.min_scalar_type(values.max())])


def unpacked(data: bytes) -> np.ndarray:
    """Numbers of one part of ``packed_rows``."""
    plain = zstandard.ZstdDecompressor().decompress(data)
    return np.frombuffer(plain, f"u{plain[0]}", offset=1)


def _count_chunks(max_words: int, buckets: int):
    """Task body: texts with their language in, counted phrases by bucket out."""
    factors = np.array([2 * xxhash.xxh64_intdigest(str(i), 5) % 2**64 | 1 for i in range(max_words)], np.uint64)

    def dealt(lang: str, texts: pa.Array) -> Iterator[tuple]:
        ids, words = _word_ids(texts)
        rows, counts = _chunk_phrases(ids, max_words)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words.to_pylist()), np.uint64, len(words))
        hashes = np.r_[hashes, np.uint64(0)]  # for -1
        mixed = sum(hashes[rows[:, i]] * factor for i, factor in enumerate(factors))
        bucket = ((mixed ^ mixed >> np.uint64(31)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            used = np.zeros(len(words) + 1, bool)
            used[rows[part]] = True
            used[-1] = False  # where -1 points to
            local = np.where(used, np.cumsum(used, dtype=np.int32) - 1, -1)[rows[part]]
            yield int(bucket[part[0]]), lang, words.filter(pa.array(used[:-1])), *packed_rows(local, counts[part])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            table = pa.table(batch.columns, ["lang", "text"])
            for lang in pc.unique(table["lang"]).to_pylist():
                texts = table.filter(pc.equal(table["lang"], lang))["text"].combine_chunks()
                turn = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // CHUNK_BYTES
                edges = np.r_[0, np.flatnonzero(np.diff(turn)) + 1, len(texts)]
                for a, b in zip(edges, edges[1:]):
                    found = list(zip(*dealt(lang, texts[a:b])))
                    lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found[2])], dtype=np.int32), pa.concat_arrays(found[2]))
                    lines = pc.binary_join(lists, "\n").cast(pa.binary()).to_pylist()
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(found[0], pa.int32()),
                            pa.array(found[1], pa.string()),
                            pa.array(map(pack, lines), pa.binary()),
                            pa.array(found[3], pa.binary()),
                            pa.array(found[4], pa.binary()),
                        ],
                        ["bucket", "lang", "words", "phrases", "counts"],
                    )

    return count


def _frequent(max_words: int, least: int):
    """Body of a bucket: phrases counted by many chunks in, frequent phrases with their total out."""

    def heavy(rows: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order, starts, ends = equal_partitions(np.ascontiguousarray(rows.T), weights, least)
        before = np.r_[0, np.cumsum(weights[order], dtype=np.int64)]
        return rows[order[starts]], before[ends] - before[starts]

    def merge(table: pa.Table) -> pa.Table:
        out = []
        for lang in pc.unique(table["lang"]).to_pylist():
            part = table.filter(pc.equal(table["lang"], lang))
            lines = pa.array([zstandard.ZstdDecompressor().decompress(w) for w in part["words"].to_pylist()], pa.binary()).cast(pa.string())
            lists = pc.split_pattern(lines, "\n")
            words = lists.flatten().dictionary_encode()
            ids = np.r_[words.indices.to_numpy(zero_copy_only=False).astype(np.int32), np.int32(-1)]
            base = np.cumsum(np.r_[0, pc.list_value_length(lists).to_numpy(zero_copy_only=False)])
            rows = [unpacked(p).reshape(max_words, -1).T.astype(np.int64) - 1 for p in part["phrases"].to_pylist()]
            rows = np.concatenate([ids[np.where(r >= 0, r + b, -1)] for r, b in zip(rows, base)])
            weights = np.concatenate([unpacked(c).astype(np.int64) for c in part["counts"].to_pylist()])
            turns = 1 + len(rows) // SORTED_ROWS
            found, totals = zip(*(heavy(rows[turn], weights[turn]) for turn in (rows[:, 0] % turns == i for i in range(turns))))
            found, totals = np.concatenate(found), np.concatenate(totals)
            size = (found >= 0).sum(axis=1)
            for n in np.unique(size):
                here = size == n
                columns = [words.dictionary.take(pa.array(found[here, i])) for i in range(n)]
                phrase = pc.binary_join_element_wise(*columns, " ") if n else pa.array([""] * int(here.sum()))
                out.append(pa.table([pa.array([lang] * len(phrase)), phrase, pa.array(size[here], pa.int32()), pa.array(totals[here])], names))
        return pa.concat_tables(out) if out else pa.table({n: pa.array([], t) for n, t in zip(names, kinds)})

    names, kinds = ["lang", "phrase", "size", "count"], [pa.string(), pa.string(), pa.int32(), pa.int64()]
    return merge


def phrase_counts(docs: DataFrame, max_words: int = 3, least: int = 10, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every phrase of up to ``max_words`` words that occurs ``least`` times or more in its language.

    Output ``lang, phrase, size, count``; the phrase of no words counts all words. A-Z
    are lower-cased. Phrases lie within pieces, which end at ``. , ; : ! ?`` and line
    breaks, and overlapping occurrences count. Null texts hold nothing; a null
    language is ``und``. Repeated rows count again.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).cast("string").alias("text")
    ).where(F.length("text") > 0)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, size // BUCKET_BYTES)
    counted = texts.mapInArrow(
        _count_chunks(max_words, buckets), "bucket int, lang string, words binary, phrases binary, counts binary"
    )
    return counted.groupBy("bucket").applyInArrow(_frequent(max_words, least), "lang string, phrase string, size int, count long")


def _part(first: Column, length: Column) -> Column:
    """The ``length`` words of ``words`` from number ``first`` (from 1) on, as a phrase."""
    return F.array_join(F.slice("words", first, length), " ")


def collocations(counts: DataFrame, top: int = 2000, absorbed_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how far they exceed what their parts suggest.

    ``counts`` comes from ``phrase_counts``. A phrase that occurs ``a`` times and is cut
    in two parts with ``l`` and ``r`` occurrences scores ``floor(1000000 a a / (l r))``;
    its weakest cut counts (ties: the shortest first part). A phrase is left out if a
    longer frequent one that contains it occurs at least ``absorbed_percent`` percent as
    often. Ties of the score go to the more frequent phrase, then by text.

    Output ``lang, rank, phrase, a, l, r, n, score``, ``n`` being the words of the language.
    """
    counts = stored(counts)
    phrases = counts.where("size >= 2").select("lang", "phrase", "size", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("head"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    cuts = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
    wide = lambda column: F.col(column).cast("decimal(19,0)")
    cuts = cuts.withColumns({"_over": wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)"), "_under": wide("l") * wide("r")})
    weakest = F.min(F.struct(F.expr("_over div _under").alias("score"), "k", "l", "r")).alias("_cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest)
    inner = phrases.where("size > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("i"))
    longer = inner.select("lang", _part(F.col("i"), F.col("k")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("_longer").isNull() | (100 * F.col("_longer") < absorbed_percent * F.col("a"))
    )
    best = [F.col("_cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    # First the best of every part, so that no task ranks all phrases of a language.
    part_rank = F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*best))
    kept = kept.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(TOP_PARTS))).withColumn("_rank", part_rank).where(F.col("_rank") <= top)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score")
