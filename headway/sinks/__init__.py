"""Writers: whole-table replacement, window-partitioned ingest and SQL staging views.

The one-run build from a schedule archive and landed polls is
``headway.sinks.warehouse.archive_to_views``.
"""

from headway.sinks.ingest import ingest_windows, store_windows, stored_trips, stored_updates
from headway.sinks.tables import read_partitioned, replace_partitions, replace_table
from headway.sinks.views import register_raw_tables, register_staging_views, staging_view_counts

__all__ = [
    "ingest_windows",
    "store_windows",
    "read_partitioned",
    "register_raw_tables",
    "register_staging_views",
    "replace_partitions",
    "replace_table",
    "staging_view_counts",
    "stored_trips",
    "stored_updates",
]
