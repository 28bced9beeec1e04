"""Physical-plan checks: narrow jobs stay narrow, filters reach the scan, Python stays out."""

import contextlib
import io

import pytest

from headway.schemas import CONTENT_COLUMNS
from headway.plans import realtime, schedule, windows
from tests.conftest import tables_dir

NARROW = [
    realtime.flatten_trips,
    realtime.flatten_stop_updates,
    realtime.endpoint_stop_updates,
    realtime.trip_summary,
    realtime.underway_trips,
    realtime.stations,
    realtime.conform_schema,
    realtime.scan_snapshots,
    schedule.stop_times_matching,
    schedule.with_trip_key,
    windows.assign_windows,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", NARROW, ids=lambda j: j.__name__)
def test_narrow_jobs_do_not_shuffle(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.001")))
    assert "Exchange" not in plan, plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(schedule.stop_times_matching(spark, tables_dir("sf0.001")))
    assert "StringContains(trip_id,_6)" in plan
    plan = _plan(realtime.underway_trips(spark, tables_dir("sf0.001")))
    assert "EqualNullSafe(underway,true)" in plan
    plan = _plan(realtime.current_train_locations(spark, tables_dir("sf0.001")))
    assert "In(feed_id, [1,A,B,G,J,L,N,SIR])" in plan
    assert "LessThanOrEqual(last_generated,ScalarSubquery" in plan


def test_newest_route_side_reads_few_columns(spark):
    plan = _plan(realtime.current_train_locations(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<feed_id:string,last_generated:timestamp_ntz,route_id:string>" in plan


def test_catalog_lists_every_job_with_a_description():
    from headway.__main__ import main
    from headway.plans.catalog import JOBS, describe

    assert len(JOBS) >= 50
    assert all(describe(name) for name in JOBS)
    assert main(["--list"]) == 0


@pytest.mark.parametrize(
    "job",
    [realtime.current_train_locations, realtime.stop_updates_with_stops, schedule.shape_points_with_stations],
    ids=lambda j: j.__name__,
)
def test_small_dimension_tables_are_broadcast_by_size(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_command_line_runs_a_job_to_parquet(spark, scratch):
    import os

    from headway.__main__ import main

    out = os.path.join(scratch, "stations")
    assert main(["stations", tables_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == realtime.stations(spark, tables_dir("sf0.001")).count()


def test_counting_reports_deduplicate_whole_rows(spark):
    plan = _plan(realtime.service_snapshot_features(spark, tables_dir("sf0.001")))
    exchanges = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert any("_content" in line and "_check" in line for line in exchanges)
    assert not any("stop_time_updates" in line for line in exchanges), exchanges
    hashes = [line for line in plan.splitlines() if "xxhash64(" in line and "AS _content" in line]
    assert hashes and all(f"{c}#" in hashes[0] for c in CONTENT_COLUMNS)


def test_ingest_combines_copies_before_its_shuffle(spark):
    from headway.sinks.ingest import window_rows
    from headway.sources.tables import read_table

    plan = _plan(window_rows(read_table(spark, tables_dir("sf0.001"), "feed_trips")))
    tree = plan.split("\n\n")[0]
    # Final aggregate, then the exchange, then the partial aggregate below it.
    assert tree.count("HashAggregate") == 2 and tree.count("Exchange") == 1
    assert tree.index("HashAggregate") < tree.index("Exchange") < tree.rindex("HashAggregate")


def test_ingest_brings_rows_of_a_trip_and_window_together(spark):
    from headway.sinks.ingest import window_rows
    from headway.sources.tables import read_table

    plan = _plan(window_rows(read_table(spark, tables_dir("sf0.001"), "feed_trips")))
    (exchange,) = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert "trip_id" in exchange and "partition_key" in exchange and "_content" not in exchange
