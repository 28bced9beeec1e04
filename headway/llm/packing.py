"""Tokenise documents and pack them into sequences of a fixed number of tokens.

Packing works on the histogram of lengths, never on documents: patterns of a few
lengths that fill a sequence exactly are enumerated, non-negative least squares
fits how often each one repeats, the counts are rounded down to what the
histogram still holds, and best fit places the lengths that remain. The plan has
a bounded size, whatever the number of documents. Each piece then takes the slot
that belongs to its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.common import checkpointed

END_OF_DOCUMENT = 2
# Parts into which the pieces of one length are ranked, so that a frequent length has no single task.
RANK_PARTS = 64
# Parts of the fitted repeat counts that a plan may use.
PATTERN_SHARES = (1, 0.9, 0.7, 0.4, 0)
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


@cache
def byte_pair_encoder(folder: str):
    """Encoder of the 50k byte-level vocabulary in ``folder``: text to a list of ids.

    It reads the vocabulary's rank file, whose encoder is several times faster than
    that of the JSON file and gives the same ids. Texts that its splitter cannot
    handle (hundreds of thousands of blanks in a row) go through the JSON file.
    """
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)

    @cache
    def thorough():
        from tokenizers import Tokenizer

        return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            return thorough().encode(text, add_special_tokens=False).ids

    return encode


def tokenised_pieces(
    docs: DataFrame, tokenizers: str, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity``.

    Each document is followed by ``END_OF_DOCUMENT``; a null text counts as empty, so
    it still gives one piece. Only longer documents are cut: the first piece takes
    what is left over, the others are full. Output per piece: the id column,
    ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit numbers).
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_pair_encoder(tokenizers)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                ids = np.array([*encode(text), END_OF_DOCUMENT], "<u4")
                first = (len(ids) - 1) % capacity + 1
                ends = range(first, len(ids) + 1, capacity)
                starts = [0, *ends][:-1]
                rows += [(key, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(starts, ends))]
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"]).astype({"id": batch["id"].dtype})

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(cut, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


def fit_patterns(histogram: np.ndarray, steps: int = 300) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of two or three lengths that fill a sequence, with repeat counts fitted to the histogram.

    ``histogram[n]`` is the number of pieces of length *n*; its last entry is the
    capacity. Accelerated projected gradient steps solve the non-negative least
    squares problem. Counts are rounded down and never use more pieces than there are.
    """
    capacity = len(histogram) - 1
    present = np.flatnonzero(histogram[:capacity])
    a, b = np.meshgrid(present, present, indexing="ij")
    a, b = a[a <= b], b[a <= b]
    rest = capacity - a - b
    exact = (rest == 0) | ((rest >= b) & (histogram[np.clip(rest, 0, capacity)] > 0))
    parts = np.stack([a[exact], b[exact], rest[exact]], axis=1)
    if not len(parts):
        return []
    want = histogram.astype(float)
    want[0] = 0
    there = parts > 0
    repeat, ahead, pace = np.zeros(len(parts)), np.zeros(len(parts)), 1.0
    degree = np.bincount(parts[there], minlength=capacity + 1)
    rate = 1 / (3 * degree.max())
    for _ in range(steps):
        used = sum(np.bincount(parts[:, i], ahead * there[:, i], capacity + 1) for i in range(3))
        gap = used - want
        gap[0] = 0
        stepped = np.maximum(0, ahead - rate * gap[parts].sum(axis=1))
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, repeat, pace = stepped + (pace - 1) / faster * (stepped - repeat), stepped, faster
    left, fitted = histogram.copy(), []
    for i in np.argsort(-repeat, kind="stable"):
        lengths = [int(n) for n in parts[i] if n]
        times = min(int(repeat[i]), *(int(left[n]) // lengths.count(n) for n in set(lengths)))
        if times > 0:
            fitted.append((tuple(lengths), times))
            for n in lengths:
                left[n] -= times
    return fitted


def best_fit(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack a histogram of lengths, longest first, each into the fullest sequence that has room.

    Equal sequences are handled together, so the work depends on the number of lengths only.
    """
    capacity = len(histogram) - 1
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        count = int(histogram[length])
        for free in range(length, capacity):
            groups = room[free]
            while count and groups:
                content, times = groups.pop()
                each = free // length
                full = min(times, count // each)
                if full:
                    room[free - each * length].append((content + (length,) * each, full))
                    count -= full * each
                if full < times:
                    part, times = count, times - full
                    if part:  # fewer than fill one more sequence
                        room[free - part * length].append((content + (length,) * part, 1))
                        count, times = 0, times - 1
                    if times:
                        groups.append((content, times))
                    break
            if not count:
                break
        each = capacity // length
        if count // each:
            room[capacity - each * length].append(((length,) * each, count // each))
        if count % each:
            room[capacity - count % each * length].append(((length,) * (count % each), 1))
    return [group for groups in room.values() for group in groups]


def packing_plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Contents of all sequences: tuples of lengths, each with the number of sequences that hold it.

    Exact patterns can use up the short lengths that would fill gaps later. So parts of the
    fitted repeat counts are tried too, down to none, and the plan with fewest sequences wins.
    """
    plans = [_fitted_plan(histogram, share) for share in PATTERN_SHARES]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _fitted_plan(histogram: np.ndarray, share: float) -> list[tuple[tuple[int, ...], int]]:
    """Plan that uses each fitted pattern for ``share`` of its repeats and packs the rest by best fit."""
    left, plan = histogram.astype(np.int64).copy(), []
    while share and (fitted := fit_patterns(left)):
        fitted = [(lengths, int(times * share)) for lengths, times in fitted if int(times * share)]
        plan += fitted
        for lengths, times in fitted:
            for length in lengths:
                left[length] -= times
        if share < 1 or sum(times for _, times in fitted) < 16:
            break
    return plan + best_fit(left)


def slots(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[int, np.ndarray]:
    """Per length, runs of slots as rows: first rank, first sequence, offset in the sequence."""
    runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    taken, sequence = np.zeros(capacity + 1, np.int64), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            runs[length].append((int(taken[length]), sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return {length: np.array(found, np.int64) for length, found in runs.items()}


def pack(pieces: DataFrame, capacity: int = 1024, length_col: str = "length") -> DataFrame:
    """``pieces`` with two more columns: ``sequence_id`` and ``offset``, the place of each piece.

    Lengths lie between 1 and ``capacity``. The pieces of a sequence follow each other
    without gaps from offset 0. All rows and columns are kept; what a row carries
    is shuffled once, so pass digests or keys rather than long texts. A piece of full
    length has a sequence of its own and is not shuffled. Columns named like the new
    ones are replaced. No rows give no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered = checkpointed(pieces.withColumn("_row", F.monotonically_increasing_id()))
    whole = numbered.where(F.col(length_col) == capacity)
    numbered = numbered.where(F.col(length_col) != capacity)
    numbered = numbered.withColumn("_part", F.col("_row") % RANK_PARTS)
    counts = numbered.groupBy(F.col(length_col).alias("_n"), F.col("_part").alias("_p")).count()
    earlier = Window.partitionBy("_n").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    counts = checkpointed(counts.select("_n", "_p", "count", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("_n").agg(F.sum("count").alias("count")).collect():  # one row a length
        histogram[row["_n"]] = row["count"]
    plan = packing_plan(histogram)
    found = pieces.sparkSession.sparkContext.broadcast(slots(plan, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        order = np.argsort(lengths, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if len(at):
                runs = found.value[int(lengths[at[0]])]
                run = runs[np.searchsorted(runs[:, 0], ranks[at], side="right") - 1]
                out[at, 0] = run[:, 1] + ranks[at] - run[:, 0]
                out[at, 1] = run[:, 2]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    within = F.row_number().over(Window.partitionBy(length_col, "_part").orderBy("_row")) - 1
    ranked = numbered.withColumn("_rank", within.cast("long"))
    # At most capacity x RANK_PARTS rows, so every executor can hold them.
    ranked = ranked.join(F.broadcast(counts), (F.col(length_col) == F.col("_n")) & (F.col("_part") == F.col("_p")))
    ranked = ranked.withColumn("_slot", place(F.col(length_col), F.col("_before") + F.col("_rank")))
    whole = whole.select(*pieces.columns, (F.col("_row") + sum(times for _, times in plan)).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return ranked.select(*pieces.columns, "_slot.sequence_id", "_slot.offset").unionByName(whole)


def sequences(packed: DataFrame) -> DataFrame:
    """Token ids of every sequence, from packed pieces that carry their ``ids``.

    Output ``sequence_id, ids``. A group is one sequence, so its size is bounded.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
