"""One-run warehouse build: schedule archive and landed polls to stored tables and SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.sinks.ingest import store_windows
from headway.sinks.views import register_raw_tables, register_staging_views, staging_view_counts
from headway.sources.archives import load_static_tables


def archive_to_views(spark: SparkSession, archive: str, landed: DataFrame, root: str) -> DataFrame:
    """Load a schedule archive and landed polls into ``root`` and expose everything to SQL.

    Stores ``raw_stops`` and ``raw_stop_times`` from the archive (replacing
    earlier versions), ingests ``landed`` into window-partitioned
    ``raw_trips`` and ``raw_stop_time_updates``, registers the four raw tables
    and the staging views, and returns one row per staging view with the
    rows it returns.
    """
    load_static_tables(spark, archive, root)
    store_windows(landed, root)
    register_raw_tables(spark, root)
    names = register_staging_views(spark)
    return staging_view_counts(spark, names).withColumn("n_rows", F.col("n_rows").cast("long"))
