"""Reports over several service days, on which trip ids recur (invented trips)."""

from __future__ import annotations

import datetime as dt

import pytest

from headway.operators import schedule, visits
from tests.rows import landed, trip, update

MONDAY, TUESDAY = dt.date(2026, 1, 5), dt.date(2026, 1, 6)


def clock(day, hour, minute, second=0):
    return dt.datetime.combine(day, dt.time(hour, minute, second))


def stopped(trip_id, day, *times, start_date=True, **more):
    """Sightings of a train standing at platform A1N."""
    return [
        trip(trip_id=trip_id, last_generated=clock(day, *t), location="A1N", location_status="STOPPED_AT",
             start_date=day if start_date else None, **more)
        for t in times
    ]


@pytest.fixture
def seen(spark):
    """Visits per run of two trains that call at A1N on both days."""

    def build(first, second, **more):
        rows = [r for day in (MONDAY, TUESDAY) for r in stopped("a", day, first, **more) + stopped("b", day, second, **more)]
        trips = landed(spark, rows).withColumnRenamed("last_generated", "updated_at")
        return visits.observed_stop_visits(trips, with_direction=True, per_run=True)

    return build


def hourly(spark, weekday_trips, saturday_trips):
    """Trips of route 1 that start between 8:00 and 9:00."""
    ids = [(f"w{i}", "Weekday") for i in range(weekday_trips)] + [(f"s{i}", "Saturday") for i in range(saturday_trips)]
    trips = spark.createDataFrame([(t, "1", s, 0) for t, s in ids], "trip_id string, route_id string, service_id string, direction_id int")
    calls = spark.createDataFrame([(t, "08:00:00", 1) for t, _ in ids], "trip_id string, departure_time string, stop_sequence int")
    return schedule.scheduled_trips_per_hour(trips, calls, by=("service_id", "route_id", "direction_id"))


def one_call(spark):
    trips = spark.createDataFrame([("W_a", "1", 0)], "trip_id string, route_id string, direction_id int")
    calls = spark.createDataFrame([("W_a", "A1N", 1, "08:10:00")], "trip_id string, stop_id string, stop_sequence int, arrival_time string")
    return trips, calls


def test_dwell_is_per_day(spark, seen):
    found = visits.dwell_times(seen((8, 10), (8, 20))).collect()
    assert [tuple(r) for r in found] == [("1", "A1N", 4, 0.0, 0)]


def test_runs_without_start_date_belong_to_the_day_they_were_seen(spark, seen):
    found = visits.dwell_times(seen((8, 10), (8, 20), start_date=False)).collect()
    assert [tuple(r) for r in found] == [("1", "A1N", 4, 0.0, 0)]


def test_bunching_is_found_on_every_day(spark, seen):
    found = visits.route_bunching(seen((8, 10), (8, 11))).collect()
    assert sorted((r.first_seen, r.prev_trip_id, r.trip_id, r.headway_seconds) for r in found) == [
        (clock(MONDAY, 8, 11), "a", "b", 60),
        (clock(TUESDAY, 8, 11), "a", "b", 60),
    ]


def test_bunching_is_judged_by_the_service_of_the_day(spark, seen):
    # Two weekday trips an hour: 1800 seconds apart. Six Saturday trips must not count.
    found = visits.bunching_vs_schedule(seen((8, 10), (8, 20)), hourly(spark, 2, 6)).collect()
    assert sorted((r.first_seen, r.headway_seconds, r.scheduled_headway_seconds) for r in found) == [
        (clock(MONDAY, 8, 20), 600, 1800.0),
        (clock(TUESDAY, 8, 20), 600, 1800.0),
    ]


def test_gaps_are_judged_by_the_service_of_the_day(spark, seen):
    found = visits.service_gaps(seen((8, 10), (8, 50)), hourly(spark, 6, 30)).collect()
    assert sorted((r.first_seen, r.headway_seconds, r.scheduled_headway_seconds) for r in found) == [
        (clock(MONDAY, 8, 50), 2400, 600.0),
        (clock(TUESDAY, 8, 10), 84000, 600.0),  # nothing was seen since Monday 8:50
        (clock(TUESDAY, 8, 50), 2400, 600.0),
    ]


def predicted(spark):
    """Predictions eight minutes ahead, then half a minute later, on both days; the train then stops at 8:09."""
    rows = []
    for day in (MONDAY, TUESDAY):
        for minute, second in ((10, 0), (10, 30)):
            told = [update("A1N", clock(day, 8, minute, second))]
            rows.append(trip(trip_id="a", last_generated=clock(day, 8, 2, second), start_date=day, updates=told))
        rows += stopped("a", day, (8, 9))
    return landed(spark, rows).withColumnRenamed("last_generated", "updated_at")
