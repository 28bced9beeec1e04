"""Clusters, similar documents and collocations against plain versions written from their definitions."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import floor

import numpy as np
from pyspark.sql import functions as F

from headway.llm import clusters, jaccard, jobs, phrases


def plain_clusters(rows, count, rounds):
    vectors = [(i, [floor(64 * x) for x in v]) for i, v in rows]
    drawn = sorted(vectors, key=lambda row: hashlib.sha256(f"1:{row[0]}".encode()).hexdigest())
    centroids = [v for _, v in drawn[:count]]
    near = lambda v: min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        held = defaultdict(list)
        for _, v in vectors:
            held[near(v)[1]].append(v)
        centroids = [[sum(x) // len(held[k]) for x in zip(*held[k])] if held[k] else c for k, c in enumerate(centroids)]
    found = [(i, near(v)) for i, v in vectors]
    inertia = Counter()
    for _, (distance, k) in found:
        inertia[k] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, inertia[k], sum(inertia.values()), digest[k]) for i, (d, k) in found)


def test_clusters_match_a_plain_version(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 64)) + 2 * rng.integers(-1, 2, (300, 1))).tolist()
    rows = [(i, vectors[i % 250]) for i in range(300)]  # with equal vectors
    odd = [(900, None), (901, [0.5] * 63), (902, [None] + [0.5] * 63), (903, [float("nan")] * 64), (904, [float("inf")] * 64)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    found = clusters.clustered(table)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 16, 3)
    few = clusters.clustered(table.where("vec_id < 3"))
    assert sorted(map(tuple, few.collect())) == plain_clusters(rows[:3], 16, 3)
    huge = spark.createDataFrame([(1, [3e38] * 64), (2, [-3e38] * 64), (None, [0.0] * 64)], table.schema[:2])
    assert clusters.clustered(huge, count=1).count() == 3
    empty = clusters.clustered(table.limit(0))
    assert empty.count() == 0 and empty.dtypes == found.dtypes


def plain_groups(rows, percent=90):
    def shingles(text):
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(3, len(words))
        return set(zip(*(words[i:] for i in range(size)))) if words else set()

    sets = [shingles(text) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    lowest = {x: min(rows[i][0] for i in range(len(rows)) if label[i] == x) for x in set(label)}
    return sorted((key, len(s), lowest[x]) for (key, _), s, x in zip(rows, sets, label))


def near_copies():
    """Groups around a centre, chains that drift away, shared passages, short and odd texts."""
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(4000)}"
    texts = [None, "", " \n\t", "One", "one", "a b", "A  b", "a b c", "x\x85y z\xa0w v u", "again " * 3000]
    passage = [word() for _ in range(60)]
    for _ in range(12):
        centre = [word() for _ in range(rng.randrange(20, 150))]
        texts.append(" ".join(centre))
        for _ in range(8):
            copy = list(centre)
            for _ in range(rng.randrange(1, 3)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            if rng.random() < 0.4:
                centre = copy
    texts += [" ".join(passage + [word() for _ in range(rng.randrange(2, 9))]) for _ in range(40)]
    texts += texts[15:20]
    keys = rng.sample(range(1000), len(texts))
    return list(zip(keys, texts))


def test_similar_documents_match_comparing_all_pairs(spark):
    rows = near_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit(1))
    found = sorted(map(tuple, jaccard.similar_documents(docs).collect()))
    assert found == plain_groups(rows)
    repeated = docs.unionByName(docs.limit(5)).unionByName(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    assert jaccard.similar_documents(repeated).count() == len(rows) + 8
    assert jaccard.similar_documents(docs.limit(0)).count() == 0


def test_similar_documents_write_texts_never_and_prefixes_once(spark, monkeypatch):
    written, stored = [], jaccard.stored
    monkeypatch.setattr(jaccard, "stored", lambda df: written.append(df.columns) or stored(df))
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[1:])), (3, "else")], "doc_id long, text string")
    assert sorted(map(tuple, jaccard.similar_documents(docs).collect())) == [(1, 58, 1), (2, 57, 1), (3, 1, 3)]
    assert ["a", "b"] in written and not any("packed" in columns for columns in written)
    assert sum("second" in columns for columns in written) == 1


def plain_collocations(rows, top, least=10):
    counts = defaultdict(Counter)
    for lang, text in rows:
        own = counts["und" if lang is None else lang]
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            for size in range(4):
                own.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1 if size else len(words)))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in frequent.items()):
                continue
            score, k = min((floor(Fraction(1000000 * a * a, own[p[:k]] * own[p[k:]])), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, own[()], -score))
    return sorted(out)


def test_collocations_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 5000)  # many chunks even on few rows
    rng = random.Random(3)
    words = ["The", "of", "é", "new", "york", "city", "x\xa0y", "日本", "a-b", "zz"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\r\n"]) for _ in range(rng.randrange(60)))
    rows = [(rng.choice(["en", "de", None]), text()) for _ in range(300)] + [("en", None), ("fr", ""), ("fr", " . "), ("en", "new york city " * 4000)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit("x"))
    found = phrases.collocations(phrases.phrase_counts(docs), top=60)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 60)
    assert phrases.collocations(phrases.phrase_counts(docs.limit(0))).count() == 0


def test_quicksort_keeps_heavy_partitions_whole():
    rng = np.random.default_rng(1)
    keys, weights = [rng.integers(0, 9, 3000), rng.integers(-1, 30, 3000)], rng.integers(1, 4, 3000)
    order, starts, ends = phrases.equal_partitions(keys, weights, 12)
    found = {(keys[0][order[a]], keys[1][order[a]]): weights[order[a:b]].sum() for a, b in zip(starts, ends)}
    want = Counter()
    for a, b, w in zip(*keys, weights):
        want[a, b] += w
    assert found == {pair: n for pair, n in want.items() if n >= 12}
    assert sorted(order) == list(range(3000))


def test_jobs_use_their_settings(spark, tmp_path):
    """Cut-offs of the registered jobs: 90 %, at least ten occurrences, 16 centroids."""
    base = [f"w{i}" for i in range(41)]
    texts = [" ".join(base), " ".join([*base[:40], "other"]), " ".join([*base[:38], "a", "b", "c"]), "new york " * 9, "see old town. " * 10]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r["component_id"] for r in jobs.similar_documents(spark, str(tmp_path)).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4}
    assert [r["phrase"] for r in jobs.phrase_collocations(spark, str(tmp_path)).collect()] == ["see old town"]
    rng = np.random.default_rng(2)
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(rng.normal(size=(40, 64)).tolist())], "vec_id long, embedding array<double>")
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.vector_clusters(spark, str(tmp_path)).agg(F.max("cluster")).first()[0] == 15
