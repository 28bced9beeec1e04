"""Folders of one storage system as Spark sees it: intermediate results and complete versions."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job run inside the cluster's checkpoint folder.

    ``spark.checkpoint.dir`` names storage every executor can reach; a job that
    writes tables or checkpoints must not fall back to a machine-local folder,
    so a missing setting is an error.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read from there.

    Like a checkpoint it cuts the lineage and survives lost executors, and later joins see
    its real size. A checkpoint keeps the size estimated for its plan, which loops of joins
    multiply without end.
    """
    path = shared_folder(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered_folders(spark: SparkSession, path: str, prefix: str) -> dict[int, str]:
    """Subfolders of ``path`` named ``<prefix><number>``, by number; none if ``path`` does not exist."""
    return {int(name): os.path.join(path, prefix + name) for name in named_folders(spark, path, prefix) if name.isdigit()}


def named_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """What follows ``prefix`` in the names of the subfolders of ``path``."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(where):
        return []
    names = [status.getPath().getName() for status in files.listStatus(where) if status.isDirectory()]
    return [name[len(prefix) :] for name in names if name.startswith(prefix)]


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Whether there is a file or folder of this name."""
    where = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether the write that made ``folder`` came to its end."""
    return folder_exists(spark, os.path.join(folder, "_SUCCESS"))


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Size of all files in ``folder``."""
    where = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(where).getLength()
