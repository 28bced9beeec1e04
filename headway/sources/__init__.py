"""Readers: landed realtime snapshots, stored tables and schedule zip archives."""

from headway.sources.archives import archive_csv_scan, archive_members, load_static_tables
from headway.sources.tables import read_table, scan_nested_snapshots, scan_snapshots, snapshot_entities, table_path

__all__ = [
    "archive_csv_scan",
    "archive_members",
    "load_static_tables",
    "read_table",
    "scan_nested_snapshots",
    "scan_snapshots",
    "snapshot_entities",
    "table_path",
]
