"""Nothing is lost to late or disordered data, and re-ingesting leaves nothing stale."""

import datetime as dt
import os
import zipfile

import pytest
from pyspark.sql import types as T
from headway.operators.realtime import conform_schema
from headway.schemas import RAW_STOP_TIME_UPDATES_SCHEMA
from headway.sinks import ingest_windows, read_partitioned
from headway.sources.archives import archive_csv_scan
from headway.streaming import jobs
from tests.rows import landed, trip, update

BASE = dt.datetime(2026, 1, 5, 8, 0)


def _run(spark, scratch, start, name):
    sink = os.path.join(scratch, name)
    start(spark, os.path.join(scratch, "landing", "*"), sink, sink + "-checkpoint", max_files_per_trigger=1).awaitTermination()
    return sink


def _land(spark, scratch, polls, first=0):
    for i, rows in enumerate(polls, first):
        landed(spark, rows).coalesce(1).write.parquet(os.path.join(scratch, "landing", f"{i:03d}"))


def test_streams_keep_rows_behind_a_fast_clock_and_after_a_restart(spark, scratch):
    def poll(feed, minutes, late=0):
        at = BASE + dt.timedelta(minutes=minutes)
        return [trip(trip_id=f"{feed}{minutes}", feed_id=feed, route_id=feed, last_generated=at, received_at=at + dt.timedelta(minutes=late))]

    # Feed 1's clock runs four hours ahead, and polls land 20 minutes and more out of order.
    _land(spark, scratch, [poll("1", 240), poll("A", 0, 30), poll("A", -20, 9)])
    cases = [
        (jobs.dedup_landings_stream, jobs.deduplicated_landings, 5),
        (jobs.current_positions_stream, jobs.current_positions, 5),
        (jobs.window_features_stream, jobs.window_features, 5),
        (jobs.late_landings_stream, jobs.quarantined_polls, 3),
    ]
    for start, _, _ in cases:
        _run(spark, scratch, start, start.__name__)
    _land(spark, scratch, [poll("A", 5), poll("A", -60, 9), poll("1", 240)], first=3)
    for start, read, count in cases:
        assert read(spark, _run(spark, scratch, start, start.__name__)).count() == count, start.__name__


def test_a_window_that_lists_no_stops_any_more_keeps_none(spark, scratch):
    def rows(minute, updates):
        at = BASE + dt.timedelta(minutes=minute)
        return [trip(trip_id="t", last_generated=at, received_at=at, updates=updates)]

    stops = [update("101N", BASE), update("102N", BASE)]
    ingest_windows(landed(spark, rows(0, stops) + rows(10, stops)), scratch)
    ingest_windows(landed(spark, rows(0, [])), scratch)
    stored = read_partitioned(spark, os.path.join(scratch, "raw_stop_time_updates"), RAW_STOP_TIME_UPDATES_SCHEMA)
    assert {r["partition_key"] for r in stored.collect()} == {"2026-01-05-08:10"}


def test_fractions_do_not_fit_integer_columns(spark):
    schema = T.StructType([T.StructField("n", T.IntegerType())])
    assert conform_schema(spark.createDataFrame([(2.0,), (None,)], "n double"), schema).count() == 2
    with pytest.raises(Exception, match="does not fit n"):
        conform_schema(spark.createDataFrame([(1.5,)], "n double"), schema).collect()


def test_member_without_a_schema_is_text(spark, scratch):
    with zipfile.ZipFile(os.path.join(scratch, "a.zip"), "w") as archive:
        archive.writestr("x.txt", "\ufeffid, n\n007,1\n8,\n")
    found = archive_csv_scan(spark, os.path.join(scratch, "a.zip"), "x.txt")
    assert found.dtypes == [("id", "string"), ("n", "string")]
    assert sorted(tuple(r) for r in found.collect()) == [("007", "1"), ("8", None)]
