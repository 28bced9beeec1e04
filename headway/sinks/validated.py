"""A schedule stored after its check: rows to use and rows set aside, table by table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.schemas import TABLE_SCHEMAS


def store_checked(checked: dict[str, DataFrame], root: str) -> None:
    """Store tables with a column ``broken``: each is computed and written once, split by whether a row breaks a rule."""
    for name, rows in checked.items():
        split = rows.withColumn("accepted", F.size("broken") == 0)
        split.write.mode("overwrite").partitionBy("accepted").parquet(os.path.join(root, name))


def accepted_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored rows of table ``name`` that break no rule, in the table's own columns."""
    return _read(spark, root, name, True, TABLE_SCHEMAS[name])


def rejected_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored rows of table ``name`` that were set aside, each with the rules it breaks in ``broken``."""
    return _read(spark, root, name, False, T.StructType([*TABLE_SCHEMAS[name].fields, T.StructField("broken", T.ArrayType(T.StringType()))]))


def _read(spark: SparkSession, root: str, name: str, accepted: bool, schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField("accepted", T.BooleanType())])
    return spark.read.schema(full).parquet(os.path.join(root, name)).where(F.col("accepted") == accepted).drop("accepted")
