"""Session settings for running the jobs at scale."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed around. Adaptive execution re-plans joins
# with measured sizes (broadcasting only sides that prove small), coalesces
# small shuffle partitions, splits skewed join partitions and skewed
# rebalance partitions before window-partitioned writes.
SCALE_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shuffle_partitions(total_cores: int, factor: int = 3) -> int:
    """A starting number of shuffle partitions: a few per core (adaptive execution coalesces)."""
    return max(1, total_cores * factor)


def build_session(
    app: str = "headway",
    master: str | None = None,
    total_cores: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with ``SCALE_CONF`` applied, plus ``conf`` overrides.

    ``spark.checkpoint.dir`` is left to the cluster's configuration: jobs that
    write or checkpoint read it from the session.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(SCALE_CONF)
    if total_cores:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions(total_cores))
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
