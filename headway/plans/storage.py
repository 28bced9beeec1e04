"""Jobs that store tables and read them back or expose them to SQL.

Each run writes into a fresh folder inside the cluster's checkpoint folder
(``spark.checkpoint.dir``), storage every executor can reach.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.time import window_key
from headway.operators import validation
from headway.operators.realtime import flatten_trips
from headway.plans.common import landed, shared_folder
from headway.schemas import RAW_TRIPS_SCHEMA, STOPS_SCHEMA
from headway.sinks import ingest, tables, validated, views
from headway.sources.tables import read_table


def replace_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the stops table as ``raw_stops`` (replacing it) and read it back."""
    root = shared_folder(spark, "replace-table")
    path = os.path.join(root, "raw_stops")
    tables.replace_table(read_table(spark, tables_dir, "stops"), path)
    return spark.read.schema(STOPS_SCHEMA).parquet(path)


def replace_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store landed trip rows by five-minute window and read the table back."""
    root = shared_folder(spark, "replace-partitions")
    path = os.path.join(root, "raw_trips")
    rows = flatten_trips(landed(spark, tables_dir)).withColumn("partition_key", window_key("updated_at"))
    tables.replace_partitions(rows, path)
    return tables.read_partitioned(spark, path, RAW_TRIPS_SCHEMA)


def ingest_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every landed snapshot of the eight feeds and return ``raw_trips`` as stored."""
    root = shared_folder(spark, "ingest")
    return ingest.ingest_windows(landed(spark, tables_dir), root)


def store_all(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Store the four raw tables under ``root``: realtime by window, schedule whole."""
    ingest.store_windows(landed(spark, tables_dir), root)
    tables.replace_table(read_table(spark, tables_dir, "stops"), os.path.join(root, "raw_stops"))
    tables.replace_table(read_table(spark, tables_dir, "stop_times"), os.path.join(root, "raw_stop_times"))


def staging_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the raw tables, register them and the staging models, and count each view."""
    root = shared_folder(spark, "staging")
    store_all(spark, tables_dir, root)
    views.register_raw_tables(spark, root)
    names = views.register_staging_views(spark)
    return views.staging_view_counts(spark, names).withColumn("n_rows", F.col("n_rows").cast("long"))


def validate_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the schedule, store good and bad rows apart, and report the rules broken per trip or stop."""
    root = shared_folder(spark, "schedule")
    names = ("stops", "trips", "stop_times", "shapes", "transfers")
    checked = validation.checked_schedule(**{name: read_table(spark, tables_dir, name) for name in names})
    validated.store_checked(checked, root)
    return validation.broken_rules({name: validated.rejected_rows(spark, root, name) for name in validation.SUBJECTS})
