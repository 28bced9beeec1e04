"""Column expressions used across the library."""
from headway.functions.time import (
    SERVICE_DATE,
    WINDOW_ORIGIN,
    WINDOW_SECONDS,
    add_seconds,
    at_clock,
    clock_seconds,
    clock_text,
    epoch_seconds,
    floor_time,
    hour_of,
    ntz,
    partition_key,
    seconds_between,
    window_key,
)

__all__ = [
    "SERVICE_DATE",
    "WINDOW_ORIGIN",
    "WINDOW_SECONDS",
    "add_seconds",
    "at_clock",
    "clock_seconds",
    "clock_text",
    "epoch_seconds",
    "floor_time",
    "hour_of",
    "ntz",
    "partition_key",
    "seconds_between",
    "window_key",
]
