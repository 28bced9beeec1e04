"""Text quality by weak supervision.

Simple rules each vote good or bad, or abstain. How far each can be trusted is not
set by hand: expectation maximisation estimates every rule's accuracy from how the
rules agree over all documents, and a document is judged by the probability of
good quality given its votes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.common import checkpointed

SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\v\f\r"
_UPPER = bytes(range(65, 91))
_UNMARKED = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum() or b in _BLANKS.encode())
_HAS_SYMBOL = re.compile(f"[{re.escape(SYMBOLS)}]").search
FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_exclaimed", "n_ended_lines", "n_marks", "n_symbol_lines")


def text_features(text: str | None) -> tuple[int, ...]:
    """Counts over the whole text, in the order of ``FEATURES``; null counts as empty.

    ``word_chars`` are code points in words; ``n_dup_lines`` lines with a word that
    equal an earlier line; ``n_repeat_words`` words inside three-word windows found
    twice or more; ``n_ended_lines`` lines that end like a sentence; ``n_marks`` ASCII
    characters other than letters, digits and blanks; ``n_symbol_lines`` lines with a symbol.
    """
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    repeated = 0
    if len(words) > 3:
        number = dict(zip(words, range(len(words))))
        ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        pairs = np.unique(ids[:-2] * len(words) + ids[1:-1], return_inverse=True)[1]
        _, which, counts = np.unique(pairs * len(words) + ids[2:], return_inverse=True, return_counts=True)
        twice = counts[which] > 1
        inside = np.zeros(len(words), bool)
        for shift in range(3):
            inside[shift : shift + len(twice)] |= twice
        repeated = int(inside.sum())
    return (
        len(words),
        len(text) - sum(map(text.count, _BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        len(data) - len(data.translate(None, _UPPER)),
        text.count("!"),
        sum(line.rstrip(_BLANKS).endswith((".", "?", "!", '"', ":", "…")) for line in lines),
        len(data.translate(None, _UNMARKED)),
        sum(map(bool, map(_HAS_SYMBOL, lines))),
    )


@dataclass(frozen=True)
class Rule:
    """Votes bad at ``bad`` or more and good at ``good`` or less; abstains between."""

    name: str
    value: Callable[[pd.DataFrame], pd.Series]
    good: float
    bad: float


# Most rules only know one kind of bad text and have nothing to say for good quality.
NEVER = -1.0
RULES = (
    Rule("symbols", lambda f: f.n_symbols / f.word_chars.clip(1), NEVER, 0.05),
    Rule("marks", lambda f: f.n_marks / f.word_chars.clip(1), 0.06, 0.1),
    Rule("symbol_lines", lambda f: f.n_symbol_lines / f.n_lines.clip(1), 0.1, 0.5),
    Rule("capitals", lambda f: f.n_upper / f.word_chars.clip(1), NEVER, 0.5),
    Rule("shouting", lambda f: f.n_exclaimed / f.n_words.clip(1), NEVER, 0.2),
    Rule("repeated_words", lambda f: f.n_repeat_words / f.n_words.clip(1), NEVER, 0.3),
    Rule("repeated_lines", lambda f: f.n_dup_lines / f.n_lines.clip(1), NEVER, 0.3),
    Rule("open_lines", lambda f: 1 - f.n_ended_lines / f.n_lines.clip(1), 0.1, 0.9),
    Rule("word_length", lambda f: (f.word_chars / f.n_words.clip(1) - 6).abs(), NEVER, 6),
)


def votes(features: pd.DataFrame, rules: tuple[Rule, ...] = RULES) -> np.ndarray:
    """Votes, documents by rules: 1 good, -1 bad, 0 abstained."""
    columns = []
    for rule in rules:
        value = rule.value(features).to_numpy(float)
        columns.append((value <= rule.good).astype(np.int64) - (value >= rule.bad))
    return np.stack(columns, axis=1) if len(features) else np.zeros((0, len(rules)), np.int64)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray, np.ndarray]:
    """Share of good documents and, per rule, its accuracy on good and on bad documents.

    ``patterns`` holds the distinct vote patterns and ``counts`` how many documents
    cast each. A rule starts, and stays, better than chance, which settles which of
    the two classes is the good one.
    """
    share, on_good, on_bad = 0.7, np.full(patterns.shape[1], 0.8), np.full(patterns.shape[1], 0.8)
    for _ in range(rounds):
        good = posterior(patterns, share, on_good, on_bad)
        weight, other = counts * good, counts * (1 - good)
        before = np.r_[share, on_good, on_bad]
        share = float(np.clip((weight.sum() + 1) / (counts.sum() + 2), 0.01, 0.99))
        rate = lambda w, vote: (w @ (patterns == vote) + 4) / (w @ (patterns != 0) + 5)
        on_good, on_bad = np.clip(rate(weight, 1), 0.55, 0.999), np.clip(rate(other, -1), 0.3, 0.999)
        on_bad = np.maximum(on_bad, 1.05 * (1 - on_good))  # a bad vote always speaks for bad
        if np.abs(np.r_[share, on_good, on_bad] - before).max() < 1e-7:
            break
    return share, on_good, on_bad


def posterior(patterns: np.ndarray, share: float, on_good: np.ndarray, on_bad: np.ndarray) -> np.ndarray:
    """Probability of good quality for each vote pattern; abstentions say nothing."""
    ratio = np.log(share / (1 - share)) + (patterns == 1) @ np.log(on_good / (1 - on_bad)) + (patterns == -1) @ np.log((1 - on_good) / on_bad)
    return 1 / (1 + np.exp(-np.clip(ratio, -50, 50)))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Features, votes and probability of good quality of every document.

    Output, one row per input row: the id column, ``FEATURES``, ``votes`` (one
    digit per rule: 0 bad, 1 abstained, 2 good) and ``p_good``. Accuracies are learned from
    the counts of vote patterns over all documents; there are three to the power
    of the number of rules at most.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([text_features(t) for t in batch["text"]], columns=FEATURES, dtype=np.int64)
            found.insert(0, "id", batch["id"].array)
            found["votes"] = ["".join(map(str, row)) for row in votes(found, rules) + 1]
            yield found

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    measured = rows.mapInPandas(measure, f"id {kind}, {', '.join(f'{f} long' for f in FEATURES)}, votes string")
    measured = checkpointed(measured)
    counted = measured.groupBy("votes").count().collect()
    patterns = np.array([[int(c) - 1 for c in r["votes"]] for r in counted], np.int64).reshape(-1, len(rules))
    learned = estimate(patterns, np.array([r["count"] for r in counted], float))
    table = [(r["votes"], float(p)) for r, p in zip(counted, posterior(patterns, *learned))]
    judged = docs.sparkSession.createDataFrame(table, "votes string, p_good double")
    return measured.join(F.broadcast(judged), "votes").select(F.col("id").alias(id_col), *FEATURES, "votes", "p_good")
