"""Zone-free time arithmetic on ``timestamp_ntz`` columns.

Realtime times are UTC wall-clock values. Spark's ``date_trunc``,
``date_format`` and ``timestamp_diff`` route such values through the session
time zone, which moves results across daylight-saving changes. Everything here
uses only NTZ subtraction (a day-time interval) and ``timestampadd``, which do
not consult the zone, so a window key is the same under any session setting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Five-minute windows counted from the start of the partition calendar.
WINDOW_SECONDS = 300
WINDOW_ORIGIN = dt.datetime(2026, 1, 1, 0, 0)

# Service day the schedule clock values of the data set refer to.
SERVICE_DATE = dt.date(2026, 1, 5)

_EPOCH = dt.datetime(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def to_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime(value.year, value.month, value.day)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (both NTZ), truncated toward zero."""
    return (_col(end) - _col(start)).cast("long")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 of an NTZ value, read as UTC."""
    return seconds_between(ntz(_EPOCH), ts)


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """``ts`` plus ``seconds`` (NTZ in, NTZ out), without zone rules."""
    secs = F.lit(seconds) if isinstance(seconds, int) else seconds
    return F.timestamp_add("SECOND", secs, _col(ts))


def floor_time(
    ts: Column | str,
    width_seconds: int = WINDOW_SECONDS,
    origin: dt.datetime | str = WINDOW_ORIGIN,
) -> Column:
    """Start of the tumbling window of ``width_seconds`` holding ``ts``.

    Windows are ``origin + k * width`` for integers k >= 0; a null time or one
    before ``origin`` gives null.
    """
    origin_col = ntz(origin)
    diff = _col(ts) - origin_col
    secs = diff.cast("long")
    return F.when(
        _col(ts) >= origin_col,
        F.timestamp_add("SECOND", secs - F.pmod(secs, F.lit(width_seconds)), origin_col),
    )


def hour_of(ts: Column | str) -> Column:
    """``ts`` truncated to the hour, zone-free."""
    return add_seconds(ntz(_EPOCH), epoch_seconds(ts) - F.pmod(epoch_seconds(ts), F.lit(3600)))


def partition_key(window_start: Column | str) -> Column:
    """Window key written ``yyyy-MM-dd-HH:mm`` (a string cast, not ``date_format``)."""
    text = _col(window_start).cast("string")
    return F.regexp_replace(F.substring(text, 1, 16), " ", "-")


def window_key(
    ts: Column | str,
    width_seconds: int = WINDOW_SECONDS,
    origin: dt.datetime | str = WINDOW_ORIGIN,
) -> Column:
    """Partition key of the window holding ``ts``."""
    return partition_key(floor_time(ts, width_seconds, origin))


_CLOCK = r"^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$"


def clock_seconds(clock: Column | str) -> Column:
    """GTFS ``H:MM:SS`` / ``HH:MM:SS`` clock text to seconds after midnight.

    Hours may pass 24 (service after midnight). Null, empty or malformed text
    gives null.
    """
    c = _col(clock)
    h = F.regexp_extract(c, _CLOCK, 1)
    m = F.regexp_extract(c, _CLOCK, 2)
    s = F.regexp_extract(c, _CLOCK, 3)
    return F.when(
        c.rlike(_CLOCK),
        h.cast("int") * 3600 + m.cast("int") * 60 + s.cast("int"),
    )


def clock_text(seconds: Column | str) -> Column:
    """Seconds after midnight back to ``HH:MM:SS`` with at least two-digit hours."""
    s = _col(seconds)
    return F.when(
        s.isNotNull(),
        F.format_string(
            "%02d:%02d:%02d",
            F.floor(s / 3600).cast("int"),
            F.floor(F.pmod(s, F.lit(3600)) / 60).cast("int"),
            F.pmod(s, F.lit(60)).cast("int"),
        ),
    )


def run_date(start_date: Column | str = "start_date", seen: Column | str = "updated_at") -> Column:
    """Service day of a trip run: its start date or, where that is missing, the day it was seen.

    Trip ids recur every service day, so a run is a trip id and this date.
    """
    return F.coalesce(_col(start_date), _col(seen).cast("date"))


def at_seconds(day: Column | str, seconds: Column | str) -> Column:
    """Timestamp ``seconds`` after midnight of the date ``day``."""
    return add_seconds(_col(day).cast("timestamp_ntz"), _col(seconds))


def at_clock(clock: Column | str, service_date: dt.date | str = SERVICE_DATE) -> Column:
    """Timestamp of a GTFS clock value on ``service_date`` (midnight plus the clock)."""
    return add_seconds(ntz(to_datetime(service_date)), clock_seconds(clock))
