"""Proportional fitting: both ways to fit agree, and empty tables give no cells."""

from __future__ import annotations

import pytest

from headway.llm import mixing, personal

SCHEMA = "source string, lang string, tokens long"


def fitted(docs):
    cells = mixing.calibrate(docs, ("source", "lang"), "tokens", {"lang": {"en": 0.5}}, keep=0.5).collect()
    return {(r.m0, r.m1): r.probability for r in cells}


def test_few_and_many_cells_are_fitted_alike(spark, monkeypatch):
    rows = [("web", "en", 800), ("web", "de", 300), ("book", "en", 200), ("book", "de", 500), (None, "en", 90), ("web", None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    in_one_task = fitted(docs)
    monkeypatch.setattr(mixing, "FEW_CELLS", 0)
    by_joins = fitted(docs)
    assert len(in_one_task) == len(rows)
    assert in_one_task == pytest.approx(by_joins)


def test_no_documents_give_no_cells(spark):
    assert fitted(spark.createDataFrame([], SCHEMA)) == {}


def test_redacted_contacts_keep_their_topic(spark):
    # Made up for the test.
    texts = ["write to a.b@c.example", "call +49 30 1234567", "call me", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for rows in (docs, personal.redact(docs)):
        found = rows.select("doc_id", mixing.topic(rows["text"]).alias("topic")).orderBy("doc_id").collect()
        assert [r["topic"] for r in found] == ["contacts", "contacts", "prose", "prose"]
