"""Window assignment, calendars and window-partitioned storage."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from headway.operators import realtime, windows
from headway.schemas import RAW_TRIPS_SCHEMA
from headway.sinks import ingest_windows, read_partitioned, replace_partitions, replace_table
from tests.rows import landed, trip, update


def _times(spark, values):
    return spark.createDataFrame([(v,) for v in values], "updated_at timestamp_ntz")


def test_window_keys_at_edges(spark):
    df = _times(
        spark,
        [
            dt.datetime(2026, 1, 1, 0, 4, 59, 999999),
            dt.datetime(2026, 1, 1, 0, 5, 0),
            None,
            dt.datetime(2025, 12, 31, 23, 59, 0),
        ],
    )
    out = [r["partition_key"] for r in windows.assign_windows(df).collect()]
    assert out == ["2026-01-01-00:00", "2026-01-01-00:05", None, None]


def test_window_keys_ignore_session_zone(spark):
    df = _times(spark, [dt.datetime(2026, 3, 8, 2, 33)])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = windows.assign_windows(df).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["partition_key"] == "2026-03-08-02:30"
    assert row["window_end"] == dt.datetime(2026, 3, 8, 2, 35)


def test_calendar_lists_empty_windows(spark):
    df = _times(spark, [dt.datetime(2026, 1, 1, 0, 1), dt.datetime(2026, 1, 1, 0, 12), dt.datetime(2026, 1, 1, 0, 13)])
    out = [(r["partition_key"], r["n_rows"]) for r in windows.window_calendar(df).orderBy("window_start").collect()]
    assert out == [("2026-01-01-00:00", 1), ("2026-01-01-00:05", 0), ("2026-01-01-00:10", 2)]


def _raw(spark, minutes):
    rows = [trip(trip_id=f"t{m}", last_generated=dt.datetime(2026, 1, 5, 8, 0) + dt.timedelta(minutes=m)) for m in minutes]
    df = realtime.flatten_trips(landed(spark, rows))
    return windows.assign_windows(df).drop("window_start", "window_end")


def test_replace_partitions_replaces_only_written_windows(spark, scratch):
    path = os.path.join(scratch, "raw_trips")
    replace_partitions(_raw(spark, [0, 1, 6, 12]), path)
    replace_partitions(_raw(spark, [7]), path)
    replace_partitions(_raw(spark, [7]).where(F.lit(False)), path)
    got = sorted(r["trip_id"] for r in read_partitioned(spark, path, RAW_TRIPS_SCHEMA).collect())
    assert got == ["t0", "t1", "t12", "t7"]


def test_replace_partitions_rejects_rows_without_window(spark, scratch):
    bad = _raw(spark, [0]).withColumn("partition_key", F.lit(None).cast("string"))
    with pytest.raises(Exception, match="partition_key"):
        replace_partitions(bad, os.path.join(scratch, "t"))


def test_replace_table_leaves_only_second_content(spark, scratch):
    path = os.path.join(scratch, "raw_stops")
    replace_table(spark.createDataFrame([("a",), ("b",)], "stop_id string"), path)
    replace_table(spark.createDataFrame([("c",)], "stop_id string"), path)
    assert [r[0] for r in spark.read.parquet(path).collect()] == ["c"]


def test_ingest_is_idempotent_and_rejects_unaligned_bounds(spark, scratch):
    base = dt.datetime(2026, 1, 5, 8, 0)
    rows = [trip(trip_id=f"t{m}", last_generated=base + dt.timedelta(minutes=m)) for m in (0, 3, 6)]
    rows.append(dict(rows[0], received_at=rows[0]["received_at"] + dt.timedelta(seconds=40)))
    df = landed(spark, rows)
    first = sorted(tuple(r) for r in ingest_windows(df, scratch).collect())
    second = sorted(tuple(r) for r in ingest_windows(df, scratch).collect())
    assert first == second
    assert len(first) == 3
    with pytest.raises(ValueError):
        ingest_windows(df, scratch, start="2026-01-05 08:01")


def test_stored_tables_read_a_window_range_by_folder(spark, scratch):
    import contextlib
    import io

    from headway.operators.current import service_snapshot_features
    from headway.sinks import stored_trips, stored_updates

    base = dt.datetime(2026, 1, 5, 8, 0)
    rows = [trip(trip_id=f"t{m}", last_generated=base + dt.timedelta(minutes=m), updates=[update("x")]) for m in (0, 6, 12)]
    ingest_windows(landed(spark, rows), scratch)
    some = stored_trips(spark, scratch, "2026-01-05 08:05", "2026-01-05 08:15")
    assert sorted(r["trip_id"] for r in some.collect()) == ["t12", "t6"]
    assert stored_updates(spark, scratch, "2026-01-05 08:10").count() == 1
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        some.explain()
    assert "PartitionFilters: [isnotnull(partition_key" in plan.getvalue()
    assert service_snapshot_features(some).count() == 2


def test_calendar_with_explicit_end_and_long_range(spark):
    df = _times(spark, [dt.datetime(2026, 1, 1, 0, 1)])
    short = windows.window_calendar(df, end="2026-01-01 00:12")
    assert [r["partition_key"] for r in short.orderBy("window_start").collect()] == [
        "2026-01-01-00:00",
        "2026-01-01-00:05",
        "2026-01-01-00:10",
    ]
    long = windows.window_calendar(df, end="2026-03-01 00:00")
    assert long.count() == 59 * 288
    assert long.where("n_rows > 0").count() == 1


def test_staging_views_reflect_later_writes(spark, scratch):
    import contextlib
    import io

    from headway.sinks import register_raw_tables, register_staging_views, replace_table

    base = dt.datetime(2026, 1, 5, 8, 0)
    first = [trip(trip_id="t0", last_generated=base, updates=[update("s1"), update("s2")])]
    ingest_windows(landed(spark, first), scratch)
    stops = spark.createDataFrame(
        [("s1", "One", 40.0, -74.0, 1, None)],
        "stop_id string, stop_name string, stop_lat double, stop_lon double, location_type int, parent_station string",
    )
    replace_table(stops, os.path.join(scratch, "raw_stops"))
    replace_table(
        spark.createDataFrame([("X_1_A..N", "08:00:00", "08:00:00", "s1", 1)], "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int"),
        os.path.join(scratch, "raw_stop_times"),
    )
    register_raw_tables(spark, scratch)
    register_staging_views(spark)
    assert spark.sql("SELECT count(*) FROM stg_trips").first()[0] == 1
    named = {r["stop_id"]: r["stop_name"] for r in spark.sql("SELECT * FROM stg_stop_time_updates").collect()}
    assert named == {"s1": "One", "s2": None}
    later = [trip(trip_id="t1", last_generated=base + dt.timedelta(minutes=7))]
    ingest_windows(landed(spark, later), scratch)
    assert spark.sql("SELECT count(*) FROM stg_trips").first()[0] == 2
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        spark.sql("SELECT * FROM stg_trips").explain()
    assert "PushedFilters: [EqualNullSafe(underway,true)]" in plan.getvalue()
