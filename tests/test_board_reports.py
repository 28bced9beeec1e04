"""Arrival board, snapshots, unknown stops and window lateness over a few invented trips, worked out by hand."""

from __future__ import annotations

from headway.operators import current, feeds
from tests.rows import at, landed, trip, update


def test_board_lists_the_next_arrivals_of_the_newest_snapshot(spark):
    rows = [
        # An older snapshot of the route does not count.
        trip(trip_id="old", last_generated=at(-1), updates=[update("X", at(1))]),
        trip(trip_id="a", updates=[update("X", at(5)), update("X", at(3)), update("Y", at(9))]),
        trip(trip_id="b", updates=[update("X", at(3))]),
        trip(trip_id="c", updates=[update("X", at(8)), update("Y", None)]),
        # Arrivals that are not after the time asked for are over.
        trip(trip_id="d", updates=[update("X", at(0))]),
    ]
    trips = landed(spark, rows).withColumnRenamed("last_generated", "updated_at")
    stops = spark.createDataFrame([("X", "Ex Street")], "stop_id string, stop_name string")
    found = current.stop_arrival_board(trips, stops, as_of=at(0), depth=2).collect()
    assert sorted((r.stop_id, r.rank, r.trip_id, r.arrival, r.stop_name) for r in found) == [
        ("X", 1, "a", at(3), "Ex Street"),
        ("X", 2, "b", at(3), "Ex Street"),
        ("Y", 1, "a", at(9), None),
    ]


def test_snapshots_count_landings_and_distinct_trips(spark):
    rows = [
        trip(trip_id="a", received_at=at(1)),
        trip(trip_id="b", received_at=at(1)),
        trip(trip_id="a", received_at=at(7)),
        trip(trip_id=None, last_generated=at(2), received_at=at(3)),
    ]
    found = feeds.distinct_snapshots(landed(spark, rows)).collect()
    assert sorted((r.last_generated, r.n_landings, r.first_received, r.last_received, r.n_trips) for r in found) == [
        (at(0), 2, at(1), at(7), 2),
        (at(2), 1, at(3), at(3), 0),
    ]


def test_unknown_stops_are_counted_by_kind_of_reference(spark):
    rows = [
        trip(location="00123", updates=[update("X"), update("Z"), update(None)]),
        trip(location="Z", last_generated=at(-3), updates=[update("Z")]),
        trip(location=None, updates=None),
    ]
    stops = spark.createDataFrame([("X",), ("123",)], "stop_id string")
    found = feeds.unknown_stop_references(landed(spark, rows), stops).collect()
    assert sorted((r.stop_id, r.n_location_refs, r.n_update_refs, r.first_seen) for r in found) == [
        ("00123", 1, 0, at(0)),
        ("Z", 1, 2, at(-3)),
    ]


def test_sketched_trip_counts_stay_within_their_error(spark):
    rows = [trip(trip_id=f"t{i % 500}") for i in range(1000)]
    (found,) = feeds.distinct_trips_per_window(landed(spark, rows), sketch=True).collect()
    assert found.n_rows == 1000 and abs(found.approx_trips - 500) <= 25
