import os
import zlib

import numpy as np
import pytest

from headway.llm import packing


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def reference(tokenizers):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))


def test_encoder_gives_the_ids_of_the_json_vocabulary(tokenizers):
    encode, slow = packing.byte_pair_encoder(tokenizers), reference(tokenizers)
    for text in ["", "Hello  world\n\n it's 12345!", "été 😀 ß", "a<|endoftext|>b", " " * 400_000 + "x", "x" * 5000]:
        assert encode(text) == slow.encode(text, add_special_tokens=False).ids


def test_plan_uses_every_length_once_and_fills_sequences():
    rng = np.random.default_rng(5)
    histogram = np.bincount(rng.integers(1, 65, 5000), minlength=65)
    plan = packing.packing_plan(histogram)
    used = np.zeros(65, int)
    for lengths, times in plan:
        assert sum(lengths) <= 64 and times > 0
        for length in lengths:
            used[length] += times
    assert (used == histogram).all()
    total = lambda groups: sum(times for _, times in groups)
    assert total(packing.fit_patterns(histogram)) > 0
    assert total(plan) <= total(packing.best_fit(histogram)) + 2


@pytest.mark.parametrize("seed", range(6))
def test_plan_needs_no_more_sequences_than_best_fit(seed):
    rng = np.random.default_rng(seed)
    total = lambda groups: sum(times for _, times in groups)
    for lengths in (rng.integers(1, 65, 3000), rng.integers(20, 65, 3000), np.minimum(64, rng.geometric(0.05, 3000)), rng.choice([17, 23, 31, 40], 3000)):
        histogram = np.bincount(lengths, minlength=65)
        assert total(packing.packing_plan(histogram)) <= total(packing.best_fit(histogram))


@pytest.mark.parametrize("lengths", [[], [3], [64] * 5, [33] * 7, [1] * 200, [40, 30, 20, 10, 5]])
def test_best_fit_places_everything(lengths):
    histogram = np.bincount(np.array(lengths, int), minlength=65)
    plan = packing.packing_plan(histogram)
    assert sorted(n for group, times in plan for n in group * times) == sorted(lengths)


def test_round_trip(spark, tokenizers):
    # Odd rows: null and empty texts, a repeated row, a null id, a long text, clashing extra columns.
    long = "many words go here " * 120
    rows = [(1, "one two", 7), (1, "one two", 7), (2, None, 7), (3, "", 7), (None, "no id", 7), (5, long, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    pieces = packing.tokenised_pieces(docs, tokenizers, capacity=64)
    packed = packing.pack(pieces, capacity=64).collect()
    slow = reference(tokenizers)
    want = sorted([*slow.encode(t or "", add_special_tokens=False).ids, 2] for _, t, _ in rows)
    by_doc, got = {}, []
    for r in packed:
        if r["piece"] == 0 and r["doc_id"] in (1,):
            got.append(list(np.frombuffer(r["ids"], "<u4")))
        else:
            by_doc.setdefault(r["doc_id"], []).append(r)
    for parts in by_doc.values():
        parts.sort(key=lambda r: r["piece"])
        assert [r["start"] for r in parts] == list(np.cumsum([0] + [r["length"] for r in parts])[:-1])
        assert all(r["length"] == 64 for r in parts[1:])
        got.append([int(i) for r in parts for i in np.frombuffer(r["ids"], "<u4")])
    assert sorted(map(list, got)) == want
    places = {}
    for r in packed:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    joined = {r["sequence_id"]: len(r["ids"]) // 4 for r in packing.sequences(packing.pack(pieces, capacity=64)).collect()}
    assert sum(joined.values()) == sum(map(len, want))


def test_empty_table(spark, tokenizers):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.tokenised_pieces(docs, tokenizers)).collect() == []


def test_checksum_of_ids(spark, tokenizers):
    docs = spark.createDataFrame([(1, "abc def")], "doc_id long, text string")
    (row,) = packing.tokenised_pieces(docs, tokenizers).selectExpr("crc32(ids) AS crc").collect()
    ids = np.array([*reference(tokenizers).encode("abc def", add_special_tokens=False).ids, 2], "<u4")
    assert row["crc"] == zlib.crc32(ids.tobytes())
