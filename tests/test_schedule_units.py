"""Edge cases of the schedule operators on small hand-built tables (invented stops)."""

from headway.operators import schedule, staging
from headway.functions.time import clock_seconds, clock_text


def test_stop_times_matching_is_literal_and_unanchored(spark):
    st = spark.createDataFrame(
        [("X_6..N", 1), ("WKD_600_A..N", 1), ("X6", 1), (None, 1)], "trip_id string, stop_sequence int"
    )
    out = sorted(r["trip_id"] for r in schedule.stop_times_matching(st, "_6").collect())
    assert out == ["WKD_600_A..N", "X_6..N"]


def test_trip_key_after_first_underscore(spark):
    st = spark.createDataFrame([("a_b_c",), ("a_",), ("abc",), (None,)], "trip_id string")
    out = {r["trip_id"]: r["id"] for r in schedule.with_trip_key(st).collect()}
    assert out == {"a_b_c": "b_c", "a_": "", "abc": None, None: None}


def test_route_stops_parse_route_and_drop_unmatched(spark):
    st = spark.createDataFrame(
        [("B-Wkd-1_031200_A..N", "s1"), ("B-Wkd-2_031300_A..N", "s1"), ("nomatch", "s2"), ("x_H..S", "s3")],
        "trip_id string, stop_id string",
    )
    out = sorted((r["route_id"], r["stop_id"]) for r in staging.route_stops(st).collect())
    assert out == [("A", "s1"), ("H", "s3")]


def test_shape_station_matching(spark):
    stops = spark.createDataFrame(
        [
            ("S1", "One", 40.0, -74.0, 1),
            ("S1N", "One", 40.0, -74.0, 0),
            ("S1S", "One", 40.0, -74.0, 0),
            ("S2", "Two", 41.0, -74.0, 1),
            ("S3", "Three", 41.0, -74.0, 1),
            ("SN", "Null", None, None, 1),
        ],
        "stop_id string, stop_name string, stop_lat double, stop_lon double, location_type int",
    )
    shapes = spark.createDataFrame(
        [("r", 40.0, -74.0, 0), ("r", 41.0, -74.0, 1), ("r", 41.0000001, -74.0, 2), ("r", None, None, 3)],
        "shape_id string, shape_pt_lat double, shape_pt_lon double, shape_pt_sequence int",
    )
    counts = {}
    for r in schedule.shape_points_with_stations(shapes, stops).collect():
        counts[r["shape_pt_sequence"]] = counts.get(r["shape_pt_sequence"], 0) + 1
    assert counts == {0: 1, 1: 2, 2: 1, 3: 1}
    on = sorted((r["shape_pt_sequence"], r["stop_id"]) for r in schedule.shape_stations(shapes, stops).collect())
    assert on == [(0, "S1"), (1, "S2"), (1, "S3"), (3, "SN")]


def test_clock_values(spark):
    df = spark.createDataFrame([("05:12:00",), ("5:12:00",), ("25:10:00",), ("",), (None,), ("NA",)], "c string")
    out = [r[0] for r in df.select(clock_seconds("c")).collect()]
    assert out == [18720, 18720, 90600, None, None, None]
    back = [r[0] for r in df.select(clock_text(clock_seconds("c"))).collect()]
    assert back == ["05:12:00", "05:12:00", "25:10:00", None, None, None]


def test_preview_orders_by_code_point(spark):
    trips = spark.createDataFrame([("b",), ("B",), ("a",), ("é",)], "trip_id string")
    assert [r[0] for r in schedule.preview(trips, ["trip_id"], 3).collect()] == ["B", "a", "b"]
