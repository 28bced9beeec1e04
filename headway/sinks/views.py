"""SQL access to the stored tables: raw tables and the four staging models as views.

Views are created from SQL text, which Spark re-analyzes on every use, so a
view over a stored folder lists its files at query time and reflects writes
made after it was registered.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The staging models, each a named SELECT over the raw tables.
STAGING_MODELS: dict[str, str] = {
    "stg_stops": """
        SELECT stop_id, stop_name
        FROM raw_stops
        WHERE location_type = 1
    """,
    "stg_trips": """
        SELECT updated_at, trip_id, start_date, route_id, direction, location, location_status,
               departure_time, underway, train_assigned, last_position_update,
               current_stop_sequence_index, num_stops_left, has_delay_alert
        FROM raw_trips
        WHERE underway IS TRUE
    """,
    "stg_route_stops": """
        SELECT DISTINCT regexp_extract(trip_id, '_([^_.]+)[.]', 1) AS route_id, stop_id
        FROM raw_stop_times
        WHERE trip_id RLIKE '_([^_.]+)[.]'
    """,
    "stg_stop_time_updates": """
        SELECT u.updated_at, u.trip_id, u.stop_id, u.arrival, u.departure, s.stop_name, s.location_type
        FROM raw_stop_time_updates u
        LEFT JOIN raw_stops s ON u.stop_id = s.stop_id
    """,
}

RAW_TABLES = ("raw_trips", "raw_stop_time_updates", "raw_stops", "raw_stop_times")


def _quote(path: str) -> str:
    return "`" + path.replace("`", "``") + "`"


def register_raw_tables(spark: SparkSession, root: str, names=RAW_TABLES) -> None:
    """Register each stored table under ``root/<name>`` as a view named ``name``.

    Window-partitioned tables keep their ``partition_key`` column as text.
    """
    for name in names:
        path = os.path.join(root, name)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM parquet.{_quote(path)}")


def register_staging_views(spark: SparkSession) -> list[str]:
    """Register the staging models over the raw views; returns their names."""
    for name, body in STAGING_MODELS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {body}")
    return list(STAGING_MODELS)


def staging_view_counts(spark: SparkSession, names=tuple(STAGING_MODELS)) -> DataFrame:
    """One row per view: its name and the rows a plain select of it returns."""
    parts = [f"SELECT '{n}' AS view_name, count(*) AS n_rows FROM {n}" for n in names]
    return spark.sql(" UNION ALL ".join(parts))
