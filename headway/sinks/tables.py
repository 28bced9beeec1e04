"""Persisting tables: whole replacement and replacement of time windows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def replace_table(df: DataFrame, path: str) -> None:
    """Store ``df`` at ``path`` as Parquet, replacing whatever was stored before."""
    df.write.mode("overwrite").parquet(path)


def replace_partitions(df: DataFrame, path: str, key: str = "partition_key", gathered: bool = False) -> None:
    """Store ``df`` partitioned by ``key``, replacing only the partitions present in ``df``.

    Dynamic partition overwrite is set on this write alone (the session
    default stays static). Partitions absent from ``df`` are untouched, and an
    empty ``df`` changes nothing. A row without a key fails the job before
    anything is committed.

    Rows pass through a ``rebalance`` on the key before the write: adaptive
    execution packs small windows into one task and splits a window that is
    too large for one, so each window gets few files however skewed the
    windows are. ``gathered`` says that the caller has done this already.
    """
    checked = df.withColumn(
        key,
        F.when(
            F.col(key).isNull(),
            F.raise_error(F.lit(f"row without a {key} (null or before the calendar start) cannot be stored")),
        ).otherwise(F.col(key)),
    )
    (
        (checked if gathered else checked.hint("rebalance", key))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .parquet(path)
    )


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType, key: str = "partition_key"
) -> DataFrame:
    """Read a table stored by ``replace_partitions`` with its declared schema.

    The key column is declared as a string so window keys are never inferred
    as dates or times. A filter on the key prunes whole folders.
    """
    full = T.StructType([*schema.fields, T.StructField(key, T.StringType())])
    return spark.read.schema(full).parquet(path)
