"""Build a training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, tables)`` and returns what the next one reads. The
stages run one after another, each written as Parquet before the next one
starts, so that a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.llm import jobs
from headway.plans.common import shared_folder
from headway.sources.tables import read_table

STAGES = [
    ("language", jobs.keep_known_languages),
    ("near_duplicates", jobs.keep_one_of_near_duplicates),
    ("personal_data", jobs.redact_personal_data),
    ("mixing", jobs.mix_sources),
    ("packing", jobs.pack_corpus),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``tables``; returns the packed pieces."""
    jobs.use_checkpoints(spark)
    folder = shared_folder(spark, "corpus")
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
