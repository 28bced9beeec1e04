"""Nearest neighbours and mixing."""

import numpy as np
from pyspark.sql import functions as F

from headway.llm import mixing, neighbours


def test_tree_finds_what_comparing_all_finds(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 100)
    monkeypatch.setattr(neighbours, "PIVOTS", 9)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(900, 8)) + 3 * rng.normal(size=(12, 8))[rng.integers(0, 12, 900)]
    vectors[100:400] = vectors[100]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8), (None, vectors[0].tolist()), (2004, [1.0, 2.0]), (2050, [2.0, 1.0]), (2100, [1.0])]
    table = spark.createDataFrame(rows + rows[:3], "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0"), count=5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query in range(0, 900, 50):
        cosine = np.round((unit * unit[query]).sum(axis=1), 12)
        cosine[query] = -2
        want = np.lexsort((np.arange(900), -cosine))[:5]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r[1] for r in got] == want.tolist()
        assert np.allclose([r[2] for r in got], cosine[want])
    # Vectors meet only those of their own length.
    assert [(r["query_id"], r["vec_id"], round(r["score"], 9)) for r in found if r["query_id"] > 900] == [(2050, 2004, 0.8)]
    assert len(found) == 5 * 18 + 1
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_margins_reach_their_targets(spark):
    rng = np.random.default_rng(9)
    rows = [(i, "big" if rng.random() < 0.6 else f"s{rng.integers(8)}", "en" if rng.random() < 0.7 else None, int(rng.integers(1, 90))) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens long")
    cells = mixing.calibrate(docs, ["source", "lang"], "tokens", {"lang": {"en": 0.5}}, power=1.0, keep=0.4)
    found = mixing.with_probability(docs, ["source", "lang"], cells)
    assert found.count() == 4000 and found.where("probability < 0 OR probability > 1").count() == 0
    total = sum(r[3] for r in rows)
    held = {r["lang"]: r["t"] for r in found.groupBy("lang").agg(F.sum(F.col("tokens") * F.col("probability")).alias("t")).collect()}
    assert abs(held["en"] - 0.2 * total) < 0.005 * total and abs(held[None] - 0.2 * total) < 0.005 * total
    big = sum(r[3] for r in rows if r[1] == "big") / total
    (row,) = found.where("source = 'big'").agg(F.sum(F.col("tokens") * F.col("probability")).alias("t")).collect()
    assert abs(row["t"] - 0.4 * big * total) < 0.01 * total
    drawn = found.where(mixing.drawn(F.col("probability"), "doc_id")).agg(F.sum("tokens")).first()[0]
    assert abs(drawn - 0.4 * total) < 0.04 * total
    assert mixing.with_probability(docs.limit(0), ["source"], mixing.calibrate(docs.limit(0), ["source"], "tokens")).count() == 0
