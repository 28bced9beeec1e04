"""Structured Streaming jobs over a landing folder of polls (Parquet files in the landing schema)."""

from headway.streaming.ingest import ingest_stream
from headway.streaming.jobs import (
    current_positions_stream,
    dedup_landings_stream,
    late_landings_stream,
    merge_results,
    window_features_stream,
)

__all__ = [
    "current_positions_stream",
    "dedup_landings_stream",
    "ingest_stream",
    "late_landings_stream",
    "merge_results",
    "window_features_stream",
]
