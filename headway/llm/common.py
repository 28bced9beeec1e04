"""Helpers shared by the operators: reliable checkpoints and stored intermediate results."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from headway.sinks import folders


def use_checkpoints(spark: SparkSession) -> None:
    """Make sure the session has a checkpoint folder that every executor reaches.

    The folder comes from ``spark.checkpoint.dir``. Only a local session, where
    driver and executors are one process, may fall back to a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set; this job needs a shared folder")
        folder = tempfile.mkdtemp(prefix="headway-checkpoints-")
    context.setCheckpointDir(folder)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder, so that lost executors cost no recomputation."""
    use_checkpoints(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder and read from there with its real size."""
    use_checkpoints(df.sparkSession)
    return folders.stored(df)
