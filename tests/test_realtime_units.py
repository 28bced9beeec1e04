"""Edge cases of the realtime operators on small hand-built rows."""

import datetime as dt

import pytest

from headway.operators import current, realtime, staging
from headway.schemas import RAW_TRIPS_COLUMNS
from tests.rows import at, landed, trip, update


def test_trip_summary_counts_every_listed_stop(spark):
    rows = landed(spark, [trip(updates=[update("14 St", at(2)), update("Times Sq", at(5))])])
    out = realtime.trip_summary(rows).collect()
    assert len(out) == 1
    assert (out[0]["service"], out[0]["direction"], out[0]["stops_left"]) == ("1", "N", 2)


def test_flatten_trips_counts_null_and_empty_lists_as_zero(spark):
    rows = landed(spark, [trip(trip_id="a", updates=None), trip(trip_id="b", updates=[]), trip(trip_id="c", updates=[update("x")])])
    out = {r["trip_id"]: r["num_stops_left"] for r in realtime.flatten_trips(rows).collect()}
    assert out == {"a": 0, "b": 0, "c": 1}
    assert realtime.flatten_trips(rows).columns == RAW_TRIPS_COLUMNS


@pytest.mark.parametrize("n,expected", [(0, []), (1, [0]), (2, [0, 1]), (5, [0, 4])])
def test_endpoints_by_position(spark, n, expected):
    ups = [update(f"s{i}", at(10 - i)) for i in range(n)]  # arrivals deliberately decreasing
    rows = landed(spark, [trip(updates=ups)])
    out = sorted(r["pos"] for r in realtime.endpoint_stop_updates(rows).collect())
    assert out == expected


def test_endpoints_keep_identical_first_and_last(spark):
    same = update("s", at(3))
    rows = landed(spark, [trip(updates=[same, update("m", None), same])])
    out = realtime.endpoint_stop_updates(rows).collect()
    assert sorted(r["pos"] for r in out) == [0, 2]
    assert {r["stop_id"] for r in out} == {"s"}


def test_endpoint_row_count_law(spark):
    lists = [None, [], [update("a")], [update("a"), update("b")], [update(str(i)) for i in range(7)]]
    rows = landed(spark, [trip(trip_id=str(i), updates=u) for i, u in enumerate(lists)])
    assert realtime.endpoint_stop_updates(rows).count() == sum(min(len(u or []), 2) for u in lists)
    assert realtime.flatten_stop_updates(rows).count() == sum(len(u or []) for u in lists)


def test_underway_and_stations_drop_nulls(spark):
    rows = landed(spark, [trip(trip_id="t", underway=True), trip(trip_id="f", underway=False), trip(trip_id="n", underway=None)])
    out = [r["trip_id"] for r in staging.underway_trips(realtime.flatten_trips(rows)).collect()]
    assert out == ["t"]
    stops = spark.createDataFrame(
        [("1", "A", 1), ("2", "B", 0), ("3", "C", None), ("4", "D", 2)], "stop_id string, stop_name string, location_type int"
    )
    assert [r["stop_id"] for r in staging.stations(stops).collect()] == ["1"]


def test_union_feeds_fills_missing_columns_and_keeps_duplicates(spark):
    a = realtime.flatten_trips(landed(spark, [trip(feed_id="1")]))
    b = realtime.flatten_trips(landed(spark, [trip(feed_id="G")])).drop("nyc_train_id")
    out = realtime.union_feeds(a, a, b)
    assert out.columns == RAW_TRIPS_COLUMNS
    rows = out.collect()
    assert len(rows) == 3
    assert sorted(r["nyc_train_id"] is None for r in rows) == [False, False, True]


def test_conform_schema_fails_on_values_that_do_not_fit(spark):
    df = spark.createDataFrame([("abc",)], "current_stop_sequence_index string")
    with pytest.raises(Exception, match="does not fit"):
        realtime.conform_schema(df).collect()
    ok = realtime.conform_schema(spark.createDataFrame([("12",)], "current_stop_sequence_index string"))
    assert ok.collect()[0]["current_stop_sequence_index"] == 12
    assert ok.columns == RAW_TRIPS_COLUMNS


def _stops(spark):
    return spark.createDataFrame(
        [("101N", "Alpha"), ("202S", "Beta")], "stop_id string, stop_name string"
    )


def test_latest_snapshot_keeps_each_routes_newest_and_drops_silent_routes(spark):
    rows = [
        trip(trip_id="a1", route_id="1", last_generated=at(0, 0)),
        trip(trip_id="a2", route_id="1", last_generated=at(0, 30)),
        trip(trip_id="b1", route_id="B", feed_id="B", last_generated=at(0, 27)),
        trip(trip_id="old", route_id="L", feed_id="L", last_generated=at(-15)),
        trip(trip_id="nul", route_id=None, feed_id="N", last_generated=at(0, 10)),
    ]
    out = current.latest_snapshot(realtime.flatten_trips(landed(spark, rows)))
    assert sorted(r["trip_id"] for r in out.collect()) == ["a2", "b1", "nul"]


def test_current_train_locations_excludes_trips_missing_from_newest_snapshot(spark):
    rows = [
        trip(trip_id="gone", last_generated=at(0), location="101N", location_status="STOPPED_AT"),
        trip(trip_id="here", last_generated=at(0), location="101N", location_status="STOPPED_AT"),
        trip(trip_id="here", last_generated=at(1), location="999N", location_status="IN_TRANSIT_TO"),
        trip(trip_id="idle", last_generated=at(1), underway=False),
    ]
    trips = realtime.distinct_trip_rows(landed(spark, rows))
    out = current.current_train_locations(realtime.to_raw_trips(trips), _stops(spark)).collect()
    assert [(r["trip_id"], r["location"], r["stop_name"]) for r in out] == [("here", "999N", None)]


def test_repeated_landings_count_once(spark):
    base = trip(updates=[update("101N", at(3))])
    again = dict(base, received_at=base["received_at"] + dt.timedelta(seconds=30))
    other_feed = dict(base, feed_id="X")
    out = realtime.distinct_trip_rows(landed(spark, [base, base, again, other_feed]))
    assert out.count() == 1


def test_contents_differ_by_nulls_inside_the_stop_list(spark):
    lists = [None, [], [update("101N")], [update("101N", at(3))], [update("101N", None, at(3))], [update(None), update("101N", at(3))]]
    rows = [trip(updates=updates) for updates in lists] + [trip(updates=lists[3], has_delay_alert=None)]
    out = realtime.distinct_trip_rows(landed(spark, rows * 2), keep=["trip_id", realtime.stops_left().alias("n")])
    assert sorted(r["n"] for r in out.collect()) == [0, 0, 1, 1, 1, 1, 2]
    assert out.columns == ["updated_at", "trip_id", "n"]


def test_nested_snapshots_flatten_to_entities(spark, scratch):
    import os

    from pyspark.sql import functions as F

    from headway.schemas import LANDING_SCHEMA, TRIP_COLUMNS
    from headway.sources import scan_nested_snapshots

    rows = landed(spark, [trip(trip_id="a", updates=[update("x", at(1))]), trip(trip_id="b", updates=None)])
    nested = rows.groupBy("feed_id", "last_generated").agg(
        F.sort_array(F.collect_list(F.struct(*TRIP_COLUMNS, "stop_time_updates"))).alias("trips")
    )
    empty = spark.createDataFrame([("A", at(2))], "feed_id string, last_generated timestamp_ntz").withColumn(
        "trips", F.array().cast(nested.schema["trips"].dataType)
    )
    path = os.path.join(scratch, "snapshots")
    nested.unionByName(empty).write.json(path)
    out = scan_nested_snapshots(spark, path, feeds=None)
    assert out.schema == LANDING_SCHEMA
    got = sorted((r["trip_id"], r["stop_time_updates"] is None) for r in out.collect())
    assert got == [("a", False), ("b", True)]


def test_scan_over_disjoint_feed_lists_adds_up(spark):
    from headway.sources import scan_snapshots
    from tests.conftest import tables_dir

    path = tables_dir("odd") + "/feed_trips.parquet"
    both = scan_snapshots(spark, path, ["1", "A"]).count()
    assert both == scan_snapshots(spark, path, ["1"]).count() + scan_snapshots(spark, path, ["A"]).count()
    assert scan_snapshots(spark, path, []).count() == 0


def test_scan_snapshots_reads_json_landings_exactly(spark, scratch):
    import os

    from headway.sources import scan_snapshots

    rows = landed(spark, [trip(trip_id="a", updates=[update("00101N", at(1), at(2)), update("x", None, None)]), trip(trip_id="b", feed_id="X")])
    path = os.path.join(scratch, "landed-json")
    rows.write.json(path)
    back = scan_snapshots(spark, path, ["1"], file_format="json")
    assert back.schema == rows.schema
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in rows.where("feed_id = '1'").collect()]
