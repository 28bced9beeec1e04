"""Schedule and headway reports over a few invented trips, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from headway.operators import schedule, visits
from tests.rows import at


@pytest.fixture
def timetable(spark):
    """Route 1 north: two trips at 8 and one after midnight; south: one trip without a departure time."""
    trips = [("a", "1", 0), ("b", "1", 0), ("c", "1", 0), ("d", "1", 1)]
    calls = [
        ("a", 2, "Y", "08:09:00"), ("a", 1, "X", "08:05:00"),
        ("b", 1, "X", "08:35:00"), ("b", 2, "Y", "08:39:00"),
        ("c", 5, "Y", "24:10:00"),
        ("d", 1, "Y", ""),
    ]
    return (
        spark.createDataFrame(trips, "trip_id string, route_id string, direction_id int"),
        spark.createDataFrame(calls, "trip_id string, stop_sequence int, stop_id string, departure_time string"),
    )


def test_service_span(timetable):
    found = schedule.scheduled_service_span(*timetable).collect()
    assert sorted(map(tuple, found)) == [("1", 0, 3, "08:05:00", "24:10:00"), ("1", 1, 1, None, None)]


def test_trips_per_hour(timetable):
    found = schedule.scheduled_trips_per_hour(*timetable).collect()
    assert sorted(map(tuple, found)) == [("1", 0, 8, 2, 1800.0), ("1", 0, 24, 1, 3600.0)]


def test_stop_patterns(timetable):
    found = schedule.route_stop_patterns(*timetable).collect()
    assert sorted((r.direction_id, r.pattern, r.n_trips, r.n_stops) for r in found) == [
        (0, ["X", "Y"], 2, 2),
        (0, ["Y"], 1, 1),
        (1, ["Y"], 1, 1),
    ]


def test_headways_follow_first_sightings(spark):
    seen = [("X", "b", at(4)), ("X", "a", at(0)), ("X", "c", at(4)), ("Y", "a", at(9)), ("X", "a2", at(0) + dt.timedelta(days=1))]
    found = visits.observed_headways(spark.createDataFrame(seen, "stop_id string, trip_id string, first_seen timestamp_ntz")).collect()
    assert sorted((r.prev_trip_id, r.trip_id, r.headway_seconds) for r in found) == [("a", "b", 240), ("b", "c", 0), ("c", "a2", 86160)]
