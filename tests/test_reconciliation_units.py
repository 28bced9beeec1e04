"""Schedule/realtime reconciliation, rollups and name cleaning on small hand-built tables (invented ids)."""

import datetime as dt

from headway.operators import feeds, staging, trips
from headway.operators.realtime import distinct_trip_rows
from tests.rows import landed, trip

TRIPS_DDL = "trip_id string, route_id string, service_id string, trip_headsign string, direction_id int, shape_id string"
CALLS_DDL = "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int"


def _schedule(spark):
    schedule_trips = spark.createDataFrame(
        [
            ("W-1_048000_1..N", "1", "Weekday", "Up", 0, None),
            ("W-2_049000_1..N", "1", "Weekday", "Up", 0, None),
            ("W-3_090000_1..N", "1", "Weekday", "Up", 0, None),
            ("NOUNDERSCORE", "1", "Weekday", "Up", 0, None),
        ],
        TRIPS_DDL,
    )
    calls = spark.createDataFrame(
        [
            ("W-1_048000_1..N", "08:00:00", "08:00:00", "a", 1),
            ("W-2_049000_1..N", "8:10:00", "8:10:00", "a", 1),
            ("W-3_090000_1..N", "15:00:00", "15:00:00", "a", 1),
            ("NOUNDERSCORE", "08:05:00", "08:05:00", "a", 1),
        ],
        CALLS_DDL,
    )
    return schedule_trips, calls


def test_scheduled_trips_missing_from_the_feeds(spark):
    schedule_trips, calls = _schedule(spark)
    polls = landed(
        spark,
        [
            trip(trip_id="048000_1..N", last_generated=dt.datetime(2026, 1, 5, 7, 55)),
            trip(trip_id="999999_1..N", last_generated=dt.datetime(2026, 1, 5, 8, 20)),
        ],
    )
    missing = [r["trip_id"] for r in trips.trips_without_realtime(schedule_trips, calls, polls).collect()]
    assert missing == ["W-2_049000_1..N"]
    unknown = [(r["trip_id"], r["n_rows"]) for r in trips.realtime_trips_not_in_schedule(polls, schedule_trips).collect()]
    assert unknown == [("999999_1..N", 1)]


def test_rollup_levels(spark):
    t0 = dt.datetime(2026, 1, 5, 8, 10)
    rows = [
        trip(trip_id="a", feed_id="1", route_id="1", last_generated=t0),
        trip(trip_id="a", feed_id="1", route_id="1", last_generated=t0 + dt.timedelta(minutes=1)),
        trip(trip_id="b", feed_id="A", route_id="A", last_generated=t0 + dt.timedelta(hours=1)),
    ]
    out = feeds.service_hourly_rollup(distinct_trip_rows(landed(spark, rows), keep_feed=True))
    got = sorted((r["level"], r["feed_id"] or "", r["route_id"] or "", r["n_rows"], r["n_trips"]) for r in out.collect())
    assert got == [(0, "1", "1", 2, 1), (0, "A", "A", 1, 1), (1, "1", "", 2, 1), (1, "A", "", 1, 1), (2, "", "", 3, 2)]


def test_alert_rate_counts_unknown_flags_apart(spark):
    t0 = dt.datetime(2026, 1, 5, 8, 10)
    rows = [
        trip(trip_id="a", last_generated=t0, has_delay_alert=True),
        trip(trip_id="b", last_generated=t0, has_delay_alert=False),
        trip(trip_id="c", last_generated=t0, has_delay_alert=None),
        trip(trip_id="d", last_generated=t0 + dt.timedelta(hours=1), has_delay_alert=None),
    ]
    out = {r["hour"].hour: tuple(r)[2:] for r in feeds.delay_alert_rate(distinct_trip_rows(landed(spark, rows))).collect()}
    assert out == {8: (3, 2, 1, 0.5), 9: (1, 0, 0, None)}


def test_station_names_are_cleaned_but_not_recased(spark):
    stops = spark.createDataFrame(
        [("P", " Ōhashi \t Junction  ", None), ("PN", "x", "P"), ("QN", "y", "Q")],
        "stop_id string, stop_name string, parent_station string",
    )
    out = {r["stop_id"]: (r["station_name"], r["station_name_clean"]) for r in staging.platform_station_names(stops).collect()}
    assert out == {"PN": (" Ōhashi \t Junction  ", "Ōhashi Junction"), "QN": (None, None)}


def test_lifecycle_first_underway_and_alerts(spark):
    t0 = dt.datetime(2026, 1, 5, 8, 0)
    rows = [
        trip(trip_id="a", route_id="1", last_generated=t0, underway=False, has_delay_alert=None),
        trip(trip_id="a", route_id="1", last_generated=t0 + dt.timedelta(minutes=1), underway=True),
        trip(trip_id="a", route_id="6", last_generated=t0 + dt.timedelta(minutes=2), underway=True, has_delay_alert=True),
        trip(trip_id="b", route_id="1", last_generated=t0, underway=None, has_delay_alert=None),
    ]
    out = {r["trip_id"]: tuple(r)[1:] for r in trips.trip_lifecycle(distinct_trip_rows(landed(spark, rows))).collect()}
    assert out["a"] == ("6", t0, t0 + dt.timedelta(minutes=2), 3, t0 + dt.timedelta(minutes=1), True)
    assert out["b"] == ("1", t0, t0, 1, None, False)
