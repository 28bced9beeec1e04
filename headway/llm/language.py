"""Language identification by a linear-chain conditional random field.

Every word of a text gets a language label; labels of neighbouring words are tied
by learned transitions, so the text may switch languages. A word's features are
its letter n-grams, its affixes (n-grams that touch a word boundary) and, for
frequent words, an entry of a lexicon. Forward-backward gives each word's label
probabilities, and their mean over a document gives its language and score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.common import stored

UNDETERMINED = "und"
# The sample the field is fitted on: documents a language, and the longest text taken whole.
SAMPLE_PER_LANGUAGE = 300
SAMPLE_MAX_CHARS = 8000
# Longer texts take part with so many pieces, spread evenly, of so many characters.
EXCERPT_PIECES = 4
EXCERPT_CHARS = 500
NGRAM_SIZES = (2, 3, 4)
TABLE_BITS = 16
LEXICON_MIN_COUNT = 5
# Bytes of text whose features a task holds at a time.
SLICE_BYTES = 1 << 20

# Letters stay; other ASCII characters separate words. Bytes of letters beyond ASCII stay.
_SPACE = 32
_LETTERS = np.array([b if 97 <= b <= 122 or b >= 128 else _SPACE for b in range(256)], np.uint8)
_PLACE = np.random.default_rng(1).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


@dataclass
class Field:
    """A fitted field: label names, feature weights, lexicon, transition and start weights."""

    labels: list[str]
    ngrams: np.ndarray
    lexicon: np.ndarray
    words: np.ndarray
    transitions: np.ndarray
    start: np.ndarray


@dataclass
class Words:
    """Features of a run of words: where each begins, table entries of the n-grams that
    begin at each byte (the last entry where an n-gram would span two words), and
    whole-word hashes."""

    first: np.ndarray
    grams: list[np.ndarray]
    hashes: np.ndarray


def _normalised(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")


def _letters(data: bytes) -> np.ndarray:
    """Bytes of the words, one space before each and one at the end."""
    codes = _LETTERS[np.frombuffer(b" " + data + b" ", np.uint8)]
    space = codes == _SPACE
    return codes[~(space & np.r_[space[1:], False])]


def word_features(codes: np.ndarray) -> Words:
    """Features of the words in ``codes`` (as ``_letters`` returns them)."""
    space = codes == _SPACE
    first = np.flatnonzero(space)[:-1]
    padded = np.r_[codes, np.full(4, _SPACE, np.uint8)].astype(np.uint32)
    n, grams = len(codes) - 1, []
    value = padded[:n].copy()
    inside = np.ones(n, bool)
    open_at = np.r_[~space, np.zeros(4, bool)]
    for size in range(2, max(NGRAM_SIZES) + 1):
        value |= padded[size - 1 : size - 1 + n] << np.uint32(8 * (size - 1))
        if size > 2:
            inside = inside & open_at[size - 2 : size - 2 + n]
        if size in NGRAM_SIZES:
            slot = (value * np.uint32(2654435761) + np.uint32(size * 40503)) >> np.uint32(32 - TABLE_BITS)
            grams.append(np.where(inside, slot, np.uint32(1 << TABLE_BITS)))
    word = np.cumsum(space[:n]) - 1
    place = np.arange(n) - first[word] if n else np.zeros(0, np.int64)
    hashes = np.add.reduceat(codes[:n].astype(np.uint64) * _PLACE[place % 64], first) if n else np.zeros(0, np.uint64)
    return Words(first, grams, hashes)


def lexicon_slots(field: Field, hashes: np.ndarray) -> np.ndarray:
    """Entry of each word in the lexicon; the last entry (weight zero) for other words."""
    slot = (hashes >> np.uint64(20)).astype(np.int64) & ((1 << TABLE_BITS) - 1)
    return np.where(field.lexicon[slot] == hashes, slot, 1 << TABLE_BITS)


def emissions(field: Field, words: Words) -> np.ndarray:
    """Score of every label for every word, words by labels."""
    if not len(words.first):
        return np.zeros((0, len(field.labels)), np.float32)
    total = np.take(field.ngrams, words.grams[0], axis=0)
    for slot in words.grams[1:]:
        total += np.take(field.ngrams, slot, axis=0)
    return np.add.reduceat(total, words.first, axis=0) + field.words[lexicon_slots(field, words.hashes)]


def forward_backward(
    scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and expected transition counts.

    ``scores`` holds many chains one after another; ``starts`` marks their first
    words. The words are cut into equal columns. The product of the step
    matrices of a column carries messages across it, so that all columns then run
    forward and backward at the same time with exact messages at their edges.
    """
    n, k = scores.shape
    if not n:
        return np.zeros((0, k), np.float32), np.zeros((k, k))
    steps = max(8, int(np.sqrt(n) / 2))
    columns = -(-n // steps)
    size = steps * columns
    emit = np.ones((size, k), np.float32)
    emit[:n] = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
    reset = np.ones(size, bool)
    reset[:n] = starts
    emit = np.ascontiguousarray(emit.reshape(columns, steps, k).transpose(1, 0, 2))
    reset = np.ascontiguousarray(reset.reshape(columns, steps).T)
    move, begin = np.exp(transitions).astype(np.float32), np.exp(start).astype(np.float32)

    def step(message: np.ndarray, at: int) -> np.ndarray:
        """Rows of messages (..., k) one word forward."""
        moved = message @ move
        fresh = reset[at].reshape(-1, *[1] * (message.ndim - 1))
        moved = np.where(fresh, message.sum(axis=-1, keepdims=True) * begin, moved)
        return moved * (emit[at] if message.ndim == 2 else emit[at][:, None, :])

    across = np.broadcast_to(np.eye(k, dtype=np.float32), (columns, k, k))
    for t in range(steps):
        across = step(across, t)
        across = across / across.max(axis=(1, 2), keepdims=True)
    left, right = np.empty((columns, k), np.float32), np.empty((columns, k), np.float32)
    message = np.full(k, 1 / k, np.float32)
    for c in range(columns):
        left[c] = message
        message = message @ across[c]
        message = message / message.sum()
    message = np.full(k, 1 / k, np.float32)
    for c in reversed(range(columns)):
        right[c] = message
        message = across[c] @ message
        message = message / message.sum()
    ahead = np.empty_like(emit)
    message = left
    for t in range(steps):
        message = step(message, t)
        message = message / message.sum(axis=1, keepdims=True)
        ahead[t] = message
    behind = np.empty_like(emit)
    message = right
    for t in reversed(range(steps)):
        behind[t] = message
        carried = emit[t] * message
        message = np.where(reset[t][:, None], (carried @ begin)[:, None], carried @ move.T)
        message = message / message.sum(axis=1, keepdims=True)
    both = ahead * behind
    both /= both.sum(axis=2, keepdims=True)
    order = lambda x: x.transpose(1, 0, 2).reshape(size, k)[:n]
    probabilities = order(both)
    before, after = order(ahead)[:-1], (order(emit) * order(behind))[1:]
    joined = ((before @ move) * after).sum(axis=1)
    after = after / np.maximum(joined, 1e-30)[:, None] * ~starts[1:, None]
    return probabilities, (before.T @ after) * move


def fit_field(texts: list[str], languages: list[str], rounds: int = 5, rate: float = 0.2, seed: int = 7) -> Field | None:
    """Fit a field to texts of one known language each; ``None`` without any words.

    The texts are cut into pieces of up to 24 words, and each chain strings pieces of
    several texts together, so switching is seen and its weight learned. Steps
    follow the gradient of the log likelihood, scaled per weight by its history.
    """
    rng = np.random.default_rng(seed)
    labels = sorted(set(languages))
    k = len(labels)
    pieces, names = [], []
    for text, language in zip(texts, languages):
        split = _letters(_normalised(text)).tobytes().split()
        at = 0
        while at < len(split):
            size = int(rng.integers(3, 25))
            pieces.append(b" ".join(split[at : at + size]))
            names.append(labels.index(language))
            at += size
    if not pieces:
        return None
    field = Field(
        labels,
        np.zeros(((1 << TABLE_BITS) + 1, k), np.float32),
        np.zeros(1 << TABLE_BITS, np.uint64),
        np.zeros(((1 << TABLE_BITS) + 1, k), np.float32),
        np.zeros((k, k)),
        np.zeros(k),
    )
    seen, counts = np.unique(word_features(_letters(b" ".join(pieces))).hashes, return_counts=True)
    frequent = np.argsort(counts, kind="stable")
    frequent = frequent[counts[frequent] >= LEXICON_MIN_COUNT]
    field.lexicon[(seen[frequent] >> np.uint64(20)).astype(np.int64) & ((1 << TABLE_BITS) - 1)] = seen[frequent]
    history = [np.full(w.shape, 1e-2, np.float64) for w in (field.ngrams, field.words, field.transitions, field.start)]
    batch = 1000
    for _ in range(rounds):
        order = rng.permutation(len(pieces))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            words = word_features(_letters(b" ".join(pieces[i] for i in chosen)))
            sizes = [pieces[i].count(b" ") + 1 for i in chosen]
            truth = np.repeat([names[i] for i in chosen], sizes)
            starts = np.zeros(len(truth), bool)
            starts[np.r_[0, np.cumsum(sizes)[:-1]][::8]] = True
            found, moves = forward_backward(emissions(field, words), starts, field.transitions, field.start)
            error = -found
            error[np.arange(len(truth)), truth] += 1
            seen_moves = np.zeros((k, k))
            np.add.at(seen_moves, (truth[:-1][~starts[1:]], truth[1:][~starts[1:]]), 1)
            spread = np.repeat(error, np.diff(np.r_[words.first, len(words.grams[0])]), axis=0)
            gram = sum(_summed(slot, spread) for slot in words.grams)
            entry = _summed(lexicon_slots(field, words.hashes), error)
            slopes = (gram, entry, seen_moves - moves, error[starts].sum(axis=0))
            for i, (weights, slope) in enumerate(zip((field.ngrams, field.words, field.transitions, field.start), slopes)):
                history[i] += slope**2
                weights += rate * slope / np.sqrt(history[i])
    return field


def _summed(slot: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows of every table entry; the last entry, for no feature, stays zero."""
    size = (1 << TABLE_BITS) + 1
    sums = np.stack([np.bincount(slot, rows[:, i], size) for i in range(rows.shape[1])], axis=1)
    sums[-1] = 0
    return sums


def label_documents(field: Field, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Mean label probabilities of each text, texts by labels, and its number of words."""
    k = len(field.labels)
    means, counts = np.zeros((len(texts), k)), np.zeros(len(texts), np.int64)

    def finish(group: list[int], scores: list[np.ndarray]) -> None:
        sizes = np.array([len(s) for s in scores])
        filled = np.flatnonzero(sizes)
        if not len(filled):
            return
        first = np.cumsum(sizes) - sizes
        starts = np.zeros(int(sizes.sum()), bool)
        starts[first[filled]] = True
        found, _ = forward_backward(np.concatenate(scores), starts, field.transitions, field.start)
        at = np.array(group)[filled]
        counts[at] = sizes[filled]
        means[at] = np.add.reduceat(found.astype(np.float64), first[filled], axis=0) / sizes[filled, None]

    group, scores, held = [], [], 0
    pending: list[tuple[int, bytes]] = []

    def flush() -> None:
        """Features of all pending texts at once; their words are told apart by position."""
        if not pending:
            return
        codes = [_letters(data)[:-1] for _, data in pending]
        joined = word_features(np.r_[np.concatenate(codes), np.uint8(_SPACE)])
        scored = emissions(field, joined)
        ends = np.searchsorted(joined.first, np.cumsum([len(c) for c in codes]))
        for (i, _), part in zip(pending, np.split(scored, ends[:-1])):
            if group and group[-1] == i:
                scores[-1] = np.concatenate([scores[-1], part])
            else:
                group.append(i)
                scores.append(part)
        pending.clear()

    for i, text in enumerate(texts):
        data = _normalised(text)
        while len(data) > SLICE_BYTES:  # a very long text: its features by slices that end between words
            cut = data.rfind(b" ", 0, SLICE_BYTES)
            cut = cut if cut > 0 else SLICE_BYTES
            pending.append((i, data[:cut]))
            flush()
            data = data[cut:]
        pending.append((i, data))
        held += len(data)
        if held >= SLICE_BYTES:
            flush()
            finish(group, scores)
            group, scores, held = [], [], 0
    flush()
    finish(group, scores)
    return means, counts


def excerpt(text: Column) -> Column:
    """A short text whole; pieces of a longer one, or what follows its first letter if they have none."""
    starts = [(F.length(text) * (i / EXCERPT_PIECES)).cast("int") + 1 for i in range(EXCERPT_PIECES)]
    pieces = F.concat_ws(" ", *(F.substring(text, start, F.lit(EXCERPT_CHARS)) for start in starts))
    first = F.regexp_extract(text, rf"(?s)\p{{L}}.{{0,{EXCERPT_CHARS}}}", 0)
    return F.when(F.length(text) <= SAMPLE_MAX_CHARS, text).when(pieces.rlike(r"\p{L}"), pieces).otherwise(first)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> Field | None:
    """Fit a field to a bounded sample of labelled documents.

    About ``per_language`` different texts of each language take part (all, if it has fewer),
    chosen by a hash. However often a text is repeated, it is learned once, so copies
    neither hide a language nor crowd out other texts. Of texts over ``SAMPLE_MAX_CHARS`` characters
    it learns from excerpts. Null texts and null languages are left out. ``None`` if
    nothing can be learned.
    """
    usable = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    usable = usable.withColumn("hash", F.xxhash64("text"))
    different = stored(usable.select("lang", "hash").distinct())
    counts = different.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("hash", F.lit(11)), F.lit(1_000_000)) / 1_000_000
    chosen = different.join(counts, "lang").where(drawn < F.col("share")).select("lang", "hash")
    # A bounded number of hashes for each language, so every executor can hold them.
    sample = usable.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min(excerpt(F.col("text"))).alias("text"))
    sample = sample.orderBy("lang", "hash").collect()
    return fit_field([r["text"] for r in sample], [r["lang"] for r in sample]) if sample else None


def _predictor(model):
    """Pandas function from texts (null for those without letters) to language, score and word count."""

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        field = model.value
        for texts in batches:
            languages = np.full(len(texts), UNDETERMINED, object)
            scores, counts = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
            rows = np.flatnonzero(texts.notna().to_numpy())
            if field is not None and len(rows):
                means, counts[rows] = label_documents(field, texts.iloc[rows].tolist())
                best = means.argmax(axis=1)
                languages[rows] = np.array(field.labels, object)[best]
                scores[rows] = np.clip(means[np.arange(len(best)), best], 0, 1)
            yield pd.DataFrame({"lang_pred": languages, "score": scores, "n_words": counts})

    # Marked so that the planner never evaluates it twice, as it may when a filter uses the result.
    return F.pandas_udf(predict, "lang_pred string, score double, n_words long").asNondeterministic()


def language_column(docs: DataFrame, field: Field | None, text_col: str = "text"):
    """Column with ``lang_pred``, ``score`` (mean probability of that language over the words,
    0 to 1) and ``n_words`` of a text.

    A text that is null or has no letter gives ``und`` with score 0, as does every
    text when there is no field. Only the text is read.
    """
    text = F.col(text_col).cast("string")
    predict = _predictor(docs.sparkSession.sparkContext.broadcast(field))
    return predict(F.when(text.rlike(r"\p{L}"), text))


def identify(docs: DataFrame, field: Field | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every document: the id column, ``lang_pred``, ``score`` and ``n_words``, one row per input row."""
    found = docs.select(F.col(id_col), language_column(docs, field, text_col).alias("_found"))
    return found.select(id_col, "_found.*")


def with_language(docs: DataFrame, field: Field | None, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with the language column set to what its text says; all rows and other columns stay."""
    return docs.withColumn(lang_col, language_column(docs, field, text_col)["lang_pred"]).select(*docs.columns)
