"""Timetables that really ran, journeys, changes, trends and stored positions on hand-built rows (invented trips)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from headway.operators import correction, journeys, timetable, trends
from headway.operators.sequence import with_next
from headway.plans import timetable as jobs
from headway.plans.common import feed_rows
from headway.schemas import STOPS_SCHEMA
from headway.sinks import history
from headway.sources.tables import read_table
from tests.conftest import tables_dir
from tests.rows import at, landed, trip, update

TUESDAY = dt.date(2026, 1, 6)


def stops_table(spark, *ids):
    return spark.createDataFrame([(i, i, 0.0, 0.0, 0, None) for i in ids], STOPS_SCHEMA)


def test_a_call_is_settled_by_the_newest_snapshots_and_only_once_over(spark):
    run = [
        trip(last_generated=at(0), updates=[update("S1", None, at(1)), update("S2", at(5), at(6)), update("S3", at(9))]),
        trip(last_generated=at(4), updates=[update("S2", at(7), None), update("S3", at(10)), update("S9", at(11))]),
        trip(last_generated=at(2), received_at=at(30), updates=[update("S2", at(6), at(8)), update("S3", at(9))]),  # landed late
        trip(last_generated=at(8), updates=[update("S3", at(12))]),
        trip("blank", last_generated=at(0), updates=[update("S1", at(1))]),
        trip("blank", last_generated=at(8), updates=None),
        trip("idle", last_generated=at(0), underway=None, updates=[update("S1", at(1))]),
        trip("undated", last_generated=at(0), start_date=None, updates=[update("S1", at(1)), update("S2", None, None)]),
        trip("other", "A", last_generated=at(1), updates=[update("S1", at(1))]),
    ]
    rows = landed(spark, run + run[:3])
    found = timetable.actual_stop_times(rows, stops_table(spark, "S1", "S2", "S3")).collect()
    assert {(r["trip_id"], r["stop_id"], r["stop_order"], r["arrival"], r["departure"]) for r in found} == {
        ("031200_1..N", "S1", 1, None, at(1)), ("031200_1..N", "S2", 2, at(7), at(8)), ("undated", "S1", 1, at(1), None)
    }


def test_rebuilding_one_service_date_leaves_the_others(spark, scratch):
    stops = stops_table(spark, "S1", "S2")
    day = lambda date, minute: [trip(start_date=date, last_generated=at(0), updates=[update("S1", at(minute))]), trip("x", last_generated=at(9), updates=[])]
    both = landed(spark, day(None, 1) + day(TUESDAY, 2))
    history.store_actual_stop_times(both, stops, scratch)
    history.store_actual_stop_times(landed(spark, day(TUESDAY, 3) + day(None, 4)), stops, scratch, [TUESDAY])
    stored = lambda: {r["start_date"]: r["arrival"] for r in history.stored_stop_times(spark, scratch).collect()}
    assert stored() == {None: at(1), TUESDAY: at(3)}
    history.store_actual_stop_times(landed(spark, day(None, 4)), stops, scratch, [TUESDAY])  # nothing ran on that date after all
    assert stored() == {None: at(1)}
    assert history.stored_stop_times(spark, scratch, [TUESDAY]).count() == 0


def test_any_division_of_the_polls_gives_the_same_history(spark, tmp_path):
    rng = random.Random(5)
    place = lambda: rng.choice([("STOPPED_AT", "A"), ("IN_TRANSIT_TO", "A"), (None, None), (None, "B")])
    rows = []
    for run in [("r1", dt.date(2026, 1, 5)), ("r1", None), ("r2", TUESDAY)]:
        for minute in range(14):
            status, location = place()
            rows.append(trip(run[0], start_date=run[1], last_generated=at(minute), location_status=status, location=location))
    rows += rng.sample(rows, 6) + [dict(rows[3], location_status="STOPPED_AT", location="Z")]
    results = []
    for i, parts in enumerate((1, 3, 5)):
        rng.shuffle(rows)
        root = str(tmp_path / str(i))
        for part in range(parts):
            history.merge_positions(landed(spark, rows[part::parts]), root)
        history.merge_positions(landed(spark, rows[:4]), root)
        results.append(sorted(map(str, history.position_history(spark, root).collect())))
    assert results[0] == results[1] == results[2] and len(results[0]) > 10


def plain_arrivals(calls, transfers, start, origin):
    """Earliest arrivals by trying every ride until nothing gets earlier."""
    ways = {(a, b): (kind, least or 0) for a, b, kind, least in transfers}
    best = {}
    while True:
        before = dict(best)
        for trip_id, seq, station, _, leaves in calls:
            ready = [start] if station == origin else []
            for reached, when in best.items():
                kind, change = ways.get((reached, station), (0, 0) if reached == station else (3, 0))
                if kind != 3:
                    ready.append(when + change)
            if leaves is None or not ready or leaves < min(ready):
                continue
            for other, later, goal, arrives, _ in calls:
                if other == trip_id and later > seq and arrives is not None and arrives >= leaves:
                    best[goal] = min(best.get(goal, arrives), arrives)
        if best == before:
            return {**best, origin: start}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_earliest_arrivals_match_a_plain_search(spark, seed):
    rng = random.Random(seed)
    stations = "ABCDEFGH"
    calls = []
    for number in range(25):
        time = rng.randrange(100, 400)
        for seq in range(rng.randrange(2, 6)):
            arrives, leaves = time + rng.randrange(5, 60), time + rng.randrange(50, 80)
            calls.append((f"t{number}", seq, rng.choice(stations), rng.choice([arrives] * 9 + [None]), rng.choice([leaves] * 9 + [None])))
            time = leaves
    ways = {(rng.choice(stations), rng.choice(stations)) for _ in range(14)}
    transfers = [(a, b, rng.choice([0, 2, 2, 3]), rng.choice([None, 10, 60])) for a, b in ways]
    table = spark.createDataFrame(calls, "trip_id string, stop_sequence int, station_id string, arrival int, departure int")
    changes = spark.createDataFrame(transfers, "from_stop_id string, to_stop_id string, transfer_type int, min_transfer_time int")
    found = {r["station_id"]: r["arrival_seconds"] for r in journeys.earliest_arrivals(table, changes, 120, "A").collect()}
    assert found == plain_arrivals(calls, transfers, 120, "A")


def test_next_event_matches_looking_at_all(spark):
    rng = random.Random(2)
    when = lambda: at(60 * 24 * rng.randrange(5) + rng.randrange(4))  # a few days, many ties
    events = [(rng.choice(["x", "y", None]), when(), i) for i in range(60)]
    rows = [(rng.choice(["x", "y", None, "z"]), when(), i) for i in range(80)]
    table = lambda data: spark.createDataFrame(data, "k string, t timestamp_ntz, i int")
    for strictly in (True, False):
        found = {r["i"]: r["next"] and tuple(r["next"]) for r in with_next(table(rows), table(events), ["k"], "t", ["i"], strictly).collect()}
        follows = lambda key, time: [(t, i) for k, t, i in events if k == key and (t > time or t == time and not strictly)]
        assert found == {i: min(follows(k, t), default=None) for k, t, i in rows}


def test_only_the_label_depends_on_later_snapshots(spark):
    tables = tables_dir("odd")
    landed_rows, cut = feed_rows(spark, tables), at(20)
    features = lambda rows: {tuple(r)[:-1] for r in trends.service_trend_features(rows).where(F.col("updated_at") <= F.lit(cut)).collect()}
    early = features(landed_rows.where(F.col("last_generated") <= F.lit(cut)))
    assert early and early == features(landed_rows)


def test_corrected_predictions_miss_by_less_and_read_nothing_later(spark):
    tables = tables_dir("sf0.01")
    found = jobs.arrival_correction_model(spark, tables).cache()
    keys = ["feed_id", "start_date", "trip_id", "stop_id"]
    assert found.where("corrected_arrival IS NULL").count() == 0 and found.count() == found.select(*keys, "updated_at").distinct().count()
    actual = timetable.actual_stop_times(feed_rows(spark, tables), read_table(spark, tables, "stops")).select(*keys, "arrival")
    miss = lambda name: F.avg(F.abs((F.col(name) - F.col("arrival")).cast("long")))
    given, corrected = found.join(actual, keys).agg(miss("predicted_arrival"), miss("corrected_arrival")).first()
    assert corrected < 0.98 * given
    hour = F.lit(dt.datetime(2026, 1, 5, 10, 30))
    rows, stops = feed_rows(spark, tables), read_table(spark, tables, "stops")
    early = correction.corrected_arrivals(rows.where(F.col("last_generated") < hour), stops, "2026-01-05 10:00")
    assert early.exceptAll(found.where(F.col("updated_at") < hour)).count() == 0
