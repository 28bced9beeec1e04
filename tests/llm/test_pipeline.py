"""The whole corpus pipeline on a small table with odd rows (invented texts and contacts)."""

import random
import zlib

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from headway.llm import jobs

WORDS = {
    "en": "the and of that with have this from they which would there their about people".split(),
    "de": "der die und nicht mit sich auf eine auch werden haben einen durch wenn nur".split(),
}


@pytest.fixture()
def documents(spark):
    rng = random.Random(7)
    prose = lambda lang, size: " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "", "n", "s"]) for _ in range(size))
    rows = [(i, prose(lang, 80 + i), lang, "big" if i % 3 else "small") for i, lang in enumerate(["en", "de"] * 40)]
    rows += [(200 + i, rows[5][1] + (" more" if i else ""), "de", "big") for i in range(4)]
    rows += [(300, None, "en", "big"), (301, "", None, None), (302, "12 34", "en", "big"), (303, "write to ann@example.org or 8.8.8.8 " + prose("en", 40), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("long"))
    return docs.withColumns({name: F.lit(i) for i, name in enumerate(["probability", "_spans", "_row_key", "topic", "sequence_id"])})


def test_stages_keep_columns_and_clean_documents(spark, documents):
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == documents.columns, name
        docs = kept.cache()
        if name == "language":
            assert docs.count() == documents.count() - 3
        if name == "near_duplicates":
            assert docs.where("doc_id = 5 OR doc_id >= 200 AND doc_id < 300").count() == 1 and docs.count() == 81
        if name == "personal_data":
            (row,) = docs.where("doc_id = 303").collect()
            assert "ann@" not in row["text"] and "8.8.8.8" not in row["text"] and row["_spans"] == 1
    assert 0 < docs.count() <= 81 and docs.where("probability <> 0").count() == 0


def test_run_packs_what_the_stages_keep(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    per_sequence = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.count() > 0 and per_sequence.where("used > 1024 OR used <> end").count() == 0


def test_packed_documents_count_ids_of_the_end_mark(spark, tmp_path):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a " * 5000)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.packed_documents(spark, str(tmp_path)).collect()
    end_mark = zlib.crc32((2).to_bytes(4, "little"))
    assert {r["doc_id"]: r["ids_crc32"] for r in found if r["doc_id"] < 3} == {1: end_mark, 2: end_mark}
    whole = [r for r in found if r["length"] == 1024]
    assert len(whole) >= 4 and len({r["sequence_id"] for r in whole}) == len(whole) and all(r["offset"] == 0 for r in whole)
