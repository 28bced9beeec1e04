import random
import re

import numpy as np
import xxhash

from headway.llm import neardup
from headway.operators.components import connected_components


def plain_simhash(text):
    """Bit by bit, straight from the definition."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    if not words:
        return 0
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    """Smallest member reachable from each distinct fingerprint, by comparing all pairs."""
    prints = sorted(set(prints))
    label = {p: p for p in prints}

    def root(p):
        while label[p] != p:
            p = label[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= distance:
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {p: root(p) for p in prints}


def test_simhash_follows_its_definition():
    texts = [None, "", " \n", "One", "a b c", "A b C d É", "x\x85y z\xa0w v u", "tab\tand\x0bothers here now again " * 40]
    assert [neardup.simhash(t) for t in texts] == [plain_simhash(t) for t in texts]


def test_close_lanes_counts_bits():
    rng = np.random.default_rng(2)
    members = rng.integers(0, 2**63, 64, dtype=np.uint64)
    query = members[5]
    for i in range(0, 64, 3):  # members at known distances
        members[i] = query
        for bit in rng.choice(64, i // 3, replace=False):
            members[i] ^= np.uint64(1) << np.uint64(bit)
    bits = (members[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    planes = (bits << np.arange(64, dtype=np.uint64)[:, None]).sum(axis=0, dtype=np.uint64)[None]
    for limit in (0, 1, 3, 4, 7, 8, 12):
        (found,) = neardup.close_lanes(planes, np.array([query]), limit)
        want = sum(1 << i for i, m in enumerate(members) if int(m ^ query).bit_count() <= limit)
        assert int(found) == want


def fingerprints(count, seed):
    rng = random.Random(seed)
    prints = [rng.getrandbits(64) for _ in range(count)]
    for _ in range(count * 3):  # chains of near copies
        p = rng.choice(prints)
        for _ in range(rng.randint(1, 6)):
            p ^= 1 << rng.randrange(64)
        prints.append(p)
    return prints


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BUCKET_PART", 8)  # cut buckets into parts even on few rows
    prints = fingerprints(60, 1)
    centre = prints[0]
    prints += [centre ^ 1 << i ^ 1 << j for i in range(64) for j in range(i)][:300]  # a crowded bucket
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in set(prints)]
    links = neardup.fingerprint_links(spark.createDataFrame(signed, "fp long"), 4)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    want = components(prints, 4)
    groups = lambda label: {frozenset(k for k, v in label.items() if v == c) for c in set(label.values())}
    got = {p % 2**64: c % 2**64 for p, c in found.items()}
    assert groups({p: got.get(p, p) for p in want}) == groups(want)


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(1000, i) for i in range(1001, 1200)]
    links = spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 1000 for i in range(1000, 1200)}}


def test_documents(spark):
    body = " ".join(f"word{i}" for i in range(300))
    rows = [
        (5, body, "x"), (3, body + " end", "x"), (9, body, "x"), (9, body, "x"), (4, None, "x"), (2, "", "x"),
        (None, "alone here", "x"), (8, "another text of its own", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = {(r["doc_id"], r["component_id"]) for r in neardup.near_duplicates(docs).collect()}
    assert found == {(5, 3), (3, 3), (9, 3), (4, 2), (2, 2), (None, None), (8, 8)}
    kept = neardup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 3, 8]
    empty = spark.createDataFrame([], docs.schema)
    assert neardup.near_duplicates(empty).count() == 0 and neardup.drop_near_duplicates(empty).count() == 0
