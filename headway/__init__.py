"""headway: transit-feed analytics on Apache Spark.

Realtime trip snapshots and GTFS schedule tables go in; flat trip and
stop-prediction tables, staging views and service analytics come out, all as
lazy DataFrames that Catalyst plans and Spark runs in parallel.

Sub-packages:

* ``functions``  column expressions (time windows, GTFS clock values, trip keys)
* ``sources``    readers for landed snapshots, schedule zip archives and tables
* ``operators``  DataFrame -> DataFrame transforms (flattening, staging,
  schedule analysis, feed health, lateness, models)
* ``sinks``      table writers, window-partitioned ingest and SQL views
* ``streaming``  Structured Streaming jobs over landed polls
* ``plans``      ready-made jobs that read a folder of tables and run one report
"""

from headway.schemas import (
    DEFAULT_FEEDS,
    LANDING_SCHEMA,
    RAW_TRIPS_SCHEMA,
    RAW_STOP_TIME_UPDATES_SCHEMA,
)

__all__ = [
    "DEFAULT_FEEDS",
    "LANDING_SCHEMA",
    "RAW_TRIPS_SCHEMA",
    "RAW_STOP_TIME_UPDATES_SCHEMA",
]
