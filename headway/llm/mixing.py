"""Mix documents to target shares: rake token weights to margins, then sample by them.

Iterative proportional fitting scales the sampling probability of every cell (a
combination of, say, source, language and topic) until each margin holds its target
share of the kept tokens. Probabilities never exceed one: what a scarce value
cannot fill stays open, and nothing is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.common import checkpointed

# Up to this many cells are fitted in one task, as arrays, and their probabilities go to every
# executor. More are shuffled and joined like any other table, with the same result.
FEW_CELLS = 20_000
# Topics by what a text contains; the first pattern found decides. Redacted contacts count like others.
TOPICS = {
    "legal": r"(?i)\b(?:licen[sc]ed?|copyright|warrant(?:y|ies)|liability)\b",
    "tables": r" \| ",
    "contacts": r"@[A-Za-z0-9-]+\.|\+[0-9]|\[(?:EMAIL|PHONE)\]",
}


def topic(text: Column, topics: Mapping[str, str] = TOPICS, other: str = "prose") -> Column:
    """Topic of a text by the first pattern that it contains; ``other`` for no match, null or empty."""
    found = F.lit(other)
    for name, pattern in reversed(list(topics.items())):
        found = F.when(text.rlike(pattern), F.lit(name)).otherwise(found)
    return found


def count_words(text: Column) -> Column:
    """Words between white space; 0 for null and blank texts."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _key(column: str) -> Column:
    """A margin value as text in which null differs from every string."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("null"))


def _targets(cells: DataFrame, margin: str, shares: Mapping[str, float], power: float) -> DataFrame:
    """Target share of every value of one margin.

    Listed values get their share. The others divide the rest by their present
    weight raised to ``power`` (1 keeps their proportions, 0 makes them equal).
    Shares are scaled to one over the values that exist.
    """
    now = cells.groupBy(margin).agg(F.sum("tokens").cast("double").alias("now"))
    listed = F.lit(None).cast("double")
    for value, share in shares.items():
        listed = F.when(F.col(margin) == "=" + value, F.lit(float(share))).otherwise(listed)
    now = now.select(margin, listed.alias("share"), F.when(listed.isNull(), F.pow("now", F.lit(power))).otherwise(0.0).alias("free"))
    rest = max(0.0, 1 - sum(shares.values()))
    total = now.agg(F.sum("free").alias("all_free"))
    share = F.coalesce("share", F.lit(rest) * F.col("free") / F.greatest("all_free", F.lit(1e-300)))
    found = now.join(F.broadcast(total)).select(margin, share.alias("share"))
    present = found.agg(F.sum("share").alias("present"))
    return found.join(F.broadcast(present)).select(
        margin, (F.col("share") / F.greatest("present", F.lit(1e-300))).alias(f"{margin}_share")
    )


def calibrate(
    docs: DataFrame,
    margins: Sequence[str],
    tokens: str,
    shares: Mapping[str, Mapping[str, float]] | None = None,
    power: float = 0.8,
    keep: float = 0.8,
    rounds: int = 12,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Sampling probability of every cell of the margins.

    ``keep`` is the share of all tokens to keep. Output: one row per cell with a key
    per margin (``m0``, ``m1``, ...), ``tokens`` and ``probability``. Fitting ends
    after ``rounds``, or when no probability changes by more than ``tolerance``.
    Cells are summed before they are shuffled, so a source with most of the
    documents is no burden; only two numbers a round reach the driver.
    """
    names = [f"m{i}" for i in range(len(margins))]
    cells = docs.select(*(_key(m).alias(n) for m, n in zip(margins, names)), F.coalesce(F.col(tokens), F.lit(0)).alias("tokens"))
    cells = checkpointed(cells.groupBy(*names).agg(F.sum("tokens").alias("tokens")))
    few = cells.count() <= FEW_CELLS
    if few:  # one partition: the small sums and joins below need no shuffle
        cells = cells.coalesce(1)
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    summed = cells
    for margin, name in zip(margins, names):
        cells = cells.join(_targets(summed.select(name, "tokens"), name, (shares or {}).get(margin, {}), power), name)
    cells = checkpointed(cells.withColumn("probability", F.lit(float(keep))))
    fit = _fit_in_one_task if few else _fit_by_joins
    return fit(cells, names, keep * total, rounds if total else 0, tolerance).select(*names, "tokens", "probability")


def _fit_in_one_task(cells: DataFrame, names: Sequence[str], kept: float, rounds: int, tolerance: float) -> DataFrame:
    """Proportional fitting of few cells: all rounds in one task."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = list(batches)
        if not found:
            return
        table = pd.concat(found, ignore_index=True)
        tokens, probability = table["tokens"].to_numpy(float), table["probability"].to_numpy(float)
        margins = [(pd.factorize(table[n])[0], table[f"{n}_share"].to_numpy(float)) for n in names]
        for _ in range(rounds):
            before = probability
            for value, share in margins:
                held = np.bincount(value, tokens * probability)[value]
                ratio = np.where(held > 0, share * kept / np.where(held > 0, held, 1), 1.0)
                probability = np.minimum(1.0, probability * ratio)
            if np.abs(probability - before).max() <= tolerance:
                break
        yield table.assign(probability=probability)

    return checkpointed(cells.coalesce(1).mapInPandas(fit, cells.schema))


def _fit_by_joins(cells: DataFrame, names: Sequence[str], kept: float, rounds: int, tolerance: float) -> DataFrame:
    """The same fitting for any number of cells: a sum and a join per margin and round."""
    for _ in range(rounds):
        fitted = cells.withColumn("_was", F.col("probability"))
        for name in names:
            held = fitted.groupBy(name).agg(F.sum(F.col("tokens") * F.col("probability")).alias("_held"))
            ratio = F.when(F.col("_held") > 0, F.col(f"{name}_share") * kept / F.col("_held")).otherwise(1.0)
            fitted = fitted.join(held, name).withColumn("probability", F.least(F.lit(1.0), F.col("probability") * ratio)).drop("_held")
        fitted = checkpointed(fitted)
        change = fitted.agg(F.max(F.abs(F.col("probability") - F.col("_was")))).first()[0]
        cells = fitted.drop("_was")
        if change <= tolerance:
            break
    return cells


def with_probability(docs: DataFrame, margins: Sequence[str], cells: DataFrame) -> DataFrame:
    """``docs`` with the ``probability`` of their cell, in place of a column of that name.

    Null values of a margin are a value of their own. No documents give no rows.
    """
    names = [f"m{i}" for i in range(len(margins))]
    table = cells.select(*(F.col(n).alias(f"_{n}") for n in names), "probability")
    if cells.count() <= FEW_CELLS:
        table = F.broadcast(table)
    keyed = docs.drop("probability").withColumns({f"_{n}": _key(m) for m, n in zip(margins, names)})
    return keyed.join(table, [f"_{n}" for n in names]).drop(*(f"_{n}" for n in names))


def drawn(probability: Column, *identity: str, seed: int = 29) -> Column:
    """True with the given probability, by a hash of the row's identity: reruns draw the same rows."""
    draw = F.shiftrightunsigned(F.xxhash64(*identity, F.lit(seed)), 11) / float(1 << 53)
    return draw < probability
