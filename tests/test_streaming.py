"""Streaming jobs equal their batch counterparts across micro-batches, late polls and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from headway.functions.time import window_key
from headway.operators import feeds, realtime
from headway.schemas import CONTENT_COLUMNS, RAW_TRIPS_SCHEMA
from headway.sinks import ingest_windows, read_partitioned
from headway.streaming import ingest_stream, jobs, versions
from tests.rows import landed, trip, update

BASE = dt.datetime(2026, 1, 5, 8, 0)


def _polls():
    """Invented polls: two feeds, a window split across polls, a stale re-poll and a late landing."""
    rows = []
    for i in range(8):
        lg = BASE + dt.timedelta(seconds=90 * i)
        for feed, route in (("1", "1"), ("A", "A")):
            for k in range(3):
                rows.append(
                    trip(
                        trip_id=f"{k:06d}_{route}..N",
                        feed_id=feed,
                        route_id=route,
                        last_generated=lg,
                        received_at=lg + dt.timedelta(seconds=20),
                        location=f"{100 + i}N",
                        location_status="STOPPED_AT" if i % 2 else "IN_TRANSIT_TO",
                        has_delay_alert=(k == 1),
                        updates=[update(f"{100 + j}N", lg + dt.timedelta(minutes=j)) for j in range(i % 4)],
                    )
                )
    stale = [dict(r, received_at=r["received_at"] + dt.timedelta(seconds=30)) for r in rows if r["last_generated"] == BASE]
    late = [dict(r, received_at=r["received_at"] + dt.timedelta(minutes=25)) for r in rows if r["last_generated"] == BASE + dt.timedelta(seconds=90)]
    return rows + stale + late


def _land(spark, rows, folder, chunks):
    rows = sorted(rows, key=lambda r: r["received_at"])
    step = max(1, len(rows) // chunks)
    for n, i in enumerate(range(0, len(rows), step)):
        landed(spark, rows[i : i + step]).coalesce(1).write.parquet(os.path.join(folder, f"poll-{n:04d}"))


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_stream_equals_batch_after_restart(spark, scratch):
    rows = _polls()
    landing = os.path.join(scratch, "landing")
    first, rest = rows[: len(rows) // 2], rows[len(rows) // 2 :]
    _land(spark, first, landing, 3)
    root = os.path.join(scratch, "stream")
    ckpt = os.path.join(scratch, "ckpt")
    ingest_stream(spark, os.path.join(landing, "poll-*"), root, ckpt, max_files_per_trigger=1).awaitTermination()
    _land(spark, rest, os.path.join(scratch, "landing2"), 4)
    for name in os.listdir(os.path.join(scratch, "landing2")):
        os.rename(os.path.join(scratch, "landing2", name), os.path.join(landing, "poll-9" + name[len("poll-"):]))
    ingest_stream(spark, os.path.join(landing, "poll-*"), root, ckpt, max_files_per_trigger=2).awaitTermination()
    streamed = read_partitioned(spark, os.path.join(root, "raw_trips"), RAW_TRIPS_SCHEMA)
    batch = ingest_windows(landed(spark, rows), os.path.join(scratch, "batch"))
    assert _sorted(streamed) == _sorted(batch)


def test_stateful_streams_settle_to_batch_results(spark, scratch):
    rows = _polls()
    landing = os.path.join(scratch, "landing")
    _land(spark, rows, landing, 5)
    src = os.path.join(landing, "poll-*")

    def run(start, name, **kw):
        sink = os.path.join(scratch, name)
        start(spark, src, sink, os.path.join(scratch, name + "-ckpt"), max_files_per_trigger=1, **kw).awaitTermination()
        return sink

    batch_rows = landed(spark, rows)
    positions = jobs.current_positions(spark, run(jobs.current_positions_stream, "pos"))
    newest = batch_rows.groupBy("trip_id").agg(F.max("last_generated").alias("lg"))
    assert _sorted(positions.select("trip_id", "updated_at")) == _sorted(newest)

    quarantine = jobs.quarantined_polls(spark, run(jobs.late_landings_stream, "late"))
    assert _sorted(quarantine) == _sorted(feeds.late_landings(batch_rows))

    features = jobs.window_features(spark, run(jobs.window_features_stream, "feat"))
    distinct = realtime.distinct_trip_rows(batch_rows)
    expected = distinct.groupBy(window_key("updated_at").alias("partition_key"), "route_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("underway").eqNullSafe(True)).alias("n_underway"),
        F.count_if(F.col("has_delay_alert").eqNullSafe(True)).alias("n_delay_alerts"),
    )
    assert _sorted(features) == _sorted(expected)

    deduped = jobs.deduplicated_landings(spark, run(jobs.dedup_landings_stream, "dedup"))
    firsts = batch_rows.groupBy("feed_id", *CONTENT_COLUMNS).agg(F.min("received_at").alias("received_at"))
    cols = ["feed_id", "last_generated", "received_at", "trip_id", "route_id"]
    assert _sorted(deduped.select(*cols)) == _sorted(firsts.select(*cols))


def test_ingest_stream_over_date_folders(spark, scratch):
    rows = _polls()
    landing = os.path.join(scratch, "landing")
    ordered = sorted(rows, key=lambda r: r["received_at"])
    for n, i in enumerate(range(0, len(ordered), len(ordered) // 3 + 1)):
        chunk = landed(spark, ordered[i : i + len(ordered) // 3 + 1]).withColumn("landing_date", F.to_date("last_generated"))
        chunk.coalesce(1).write.mode("append").partitionBy("landing_date").parquet(landing)
    root = os.path.join(scratch, "stream")
    ingest_stream(
        spark, landing, root, os.path.join(scratch, "ckpt"), max_files_per_trigger=1, date_column="landing_date"
    ).awaitTermination()
    streamed = read_partitioned(spark, os.path.join(root, "raw_trips"), RAW_TRIPS_SCHEMA)
    batch = ingest_windows(landed(spark, rows), os.path.join(scratch, "batch"))
    assert _sorted(streamed) == _sorted(batch)


def test_readers_of_a_stream_that_never_wrote_are_empty(spark, scratch):
    missing = os.path.join(scratch, "never-written")
    assert jobs.quarantined_polls(spark, missing).count() == 0
    assert jobs.current_positions(spark, missing).count() == 0
    assert jobs.deduplicated_landings(spark, missing).count() == 0
    assert jobs.window_features(spark, missing).columns == ["partition_key", "route_id", "n_rows", "n_underway", "n_delay_alerts"]


def test_merging_changes_no_result_and_leaves_few_folders(spark, scratch):
    rows = sorted(_polls(), key=lambda r: r["received_at"])
    kept = {
        "positions": (jobs.current_positions_stream, jobs.POSITIONS, jobs.current_positions),
        "features": (jobs.window_features_stream, jobs.WINDOW_ROWS, jobs.window_features),
        "landings": (jobs.dedup_landings_stream, jobs.FIRST_LANDINGS, jobs.deduplicated_landings),
        "late": (jobs.late_landings_stream, jobs.LATE_POLLS, jobs.quarantined_polls),
    }
    landing = os.path.join(scratch, "landing")
    for part in range(3):
        _land(spark, rows[part::3], os.path.join(landing, f"part-{part}"), 4)
        for name, (start, result, read) in kept.items():
            plain, merged = (os.path.join(scratch, name + end) for end in ("-plain", "-merged"))
            for sink, every in ((plain, None), (merged, 3)):
                start(spark, f"{landing}/part-*/*", sink, sink + "-checkpoint", max_files_per_trigger=1, merge_every=every).awaitTermination()
            before = read(spark, merged)
            expected = _sorted(read(spark, plain))
            # A merge that stopped midway left a folder without its last file.
            spark.createDataFrame([], result.schema).write.parquet(f"{merged}/merged=0-99.stopped{part}")
            os.remove(f"{merged}/merged=0-99.stopped{part}/_SUCCESS")
            jobs.merge_results(spark, merged, result)
            assert _sorted(read(spark, merged)) == expected
            assert _sorted(before) == expected  # planned before the merge, read after it
            assert len(versions.live_versions(spark, plain)) == 4 * (part + 1) > len(versions.live_versions(spark, merged))
    merged = os.path.join(scratch, "positions-merged")
    live, replaced = versions.live_versions(spark, merged), versions.replaced_versions(spark, merged)
    assert sum(v.last - v.first + 1 for v in live) == 12
    assert not {v.path for v in live} & set(replaced) and len(replaced) >= 12 - len(live)


def test_a_batch_that_comes_again_after_a_merge_counts_once(spark, scratch):
    polls = jobs.LATE_POLLS.combine(feeds.late_landings(landed(spark, _polls())))
    for batch in range(3):
        versions.write_version(polls, scratch, batch)
    assert jobs.merge_results(spark, scratch, jobs.LATE_POLLS)
    versions.write_version(polls, scratch, 2)
    assert jobs.quarantined_polls(spark, scratch).agg(F.sum("n_rows")).first() == polls.agg(F.sum("n_rows") * 3).first()
    assert not jobs.merge_results(spark, scratch, jobs.LATE_POLLS)


def test_first_landings_keep_gaps_in_stop_lists(spark):
    from headway.streaming.jobs import FIRST_LANDINGS
    from tests.rows import at, landed, trip, update

    lists = [None, [], [None], [update(None)], [update("101N", at(3)), None], [update("101N", None, at(3))]]
    rows = [trip(updates=u, received_at=at(minute)) for u in lists for minute in (2, 1)]
    out = FIRST_LANDINGS.combine(landed(spark, rows)).collect()
    plain = lambda us: None if us is None else [None if u is None else tuple(u[c] for c in ("stop_id", "arrival", "departure")) for u in us]
    assert sorted(repr(plain(r["stop_time_updates"])) for r in out) == sorted(repr(plain(u)) for u in lists)
    assert {r["received_at"] for r in out} == {at(1)}


def test_only_contents_that_may_repeat_are_shuffled_with_their_stop_lists(spark):
    rows = [trip(trip_id=f"{i:06d}_1..N", updates=[update("101N", BASE)]) for i in range(50)]
    again = [dict(r, received_at=r["received_at"] - dt.timedelta(seconds=5)) for r in rows[:3]]
    found = jobs._first_landings(landed(spark, rows + again))
    assert _sorted(found) == _sorted(landed(spark, again + rows[3:]))
    plan = jobs._first_landings(landed(spark, rows))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression [trip_id") == 1
    assert "Union" in plan and plan.index("Union") < plan.index("RepartitionByExpression [trip_id")
