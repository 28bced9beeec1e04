"""Incidents, journey times and schedule checks against plain versions on small rows (invented trips)."""

import datetime as dt
import random

from headway.operators import incidents, journeys, validation
from headway.plans.common import feed_rows
from headway.schemas import ACTUAL_STOP_TIMES_SCHEMA, SHAPES_SCHEMA, STOP_TIMES_SCHEMA, STOPS_SCHEMA, TRANSFERS_SCHEMA, TRIPS_SCHEMA
from headway.sinks import validated
from headway.sources.tables import read_table
from tests.conftest import tables_dir
from tests.rows import at, landed, trip

GAP = dt.timedelta(minutes=5)


def plain_incidents(rows):
    """Groups of alerts by comparing each with all others: (route, start, stop, end, trains, stops)."""
    alerts = sorted({(r["route_id"], (r["feed_id"], r["start_date"], r["trip_id"]), r["location"], r["last_generated"]) for r in rows}, key=str)
    groups = {i: {i} for i in range(len(alerts))}
    for i, (route, run, place, when) in enumerate(alerts):
        for j in range(i):
            other = alerts[j]
            if other[0] == route and (other[1] == run or other[2] == place) and abs(other[3] - when) <= GAP and groups[i] is not groups[j]:
                groups[j] |= groups[i]
                for member in groups[i]:
                    groups[member] = groups[j]
    found = set()
    for members in {id(g): g for g in groups.values()}.values():
        own = [alerts[i] for i in members]
        start = min(a[3] for a in own)
        stop = min(a[2] for a in own if a[3] == start)
        found.add((own[0][0], start, stop, max(a[3] for a in own), len({a[1] for a in own}), len({a[2] for a in own})))
    return found


def spark_incidents(rows, stops):
    found = incidents.delay_incidents(rows, stops, GAP).drop("stop_name").collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


def test_incidents_equal_groups_found_by_comparing_all_alerts(spark):
    rng = random.Random(11)
    stops = spark.createDataFrame([("A", "Alpha", 0.0, 0.0, 0, None)], STOPS_SCHEMA)
    rows = []
    for _ in range(150):  # around midnight, with trains and routes that have no date or name
        when = at(16 * 60 + rng.randrange(-90, 90))
        day = rng.choice([None, dt.date(2026, 1, 5)])
        rows.append(trip(rng.choice("pqrstuvw"), last_generated=when, start_date=day, route_id=rng.choice(["1", "2", None]), location=rng.choice("ABCDEFGH"), has_delay_alert=True))
    rest = [trip("x", location="A", has_delay_alert=None), trip("x", location=None, has_delay_alert=True)]
    found = spark_incidents(landed(spark, rows + rest + rows[:20]), stops)
    assert found == plain_incidents(rows) and len(found) > 10
    assert incidents.delay_incidents(landed(spark, rest), stops).count() == 0
    one = incidents.delay_incidents(landed(spark, [trip("x", location="A", has_delay_alert=True)]), stops).first()
    assert (one["stop_name"], one["started_at"], one["ended_at"], one["n_runs"]) == ("Alpha", at(0), at(0), 1)


def test_incidents_of_landed_polls(spark):
    for name in ("odd", "sf0.01"):
        rows = feed_rows(spark, tables_dir(name))
        alerts = rows.where("has_delay_alert AND location IS NOT NULL").drop("stop_time_updates").collect()
        assert spark_incidents(rows, read_table(spark, tables_dir(name), "stops")) == plain_incidents(alerts)


def test_riders_wait_for_the_train_that_arrives_first(spark):
    stops = spark.createDataFrame([(p + side, p, 0.0, 0.0, 0, p) for p in "PQ" for side in "NS"], STOPS_SCHEMA)
    run = lambda name, *calls: [("1", None, name, stop, i + 1, arrives, leaves) for i, (stop, arrives, leaves) in enumerate(calls)]
    calls = (
        run("slow", ("PN", None, at(0)), ("QN", at(30), None))
        + run("fast", ("PN", None, at(2)), ("QN", at(10), None))
        + run("next day", ("PN", at(1440), at(1440, 30)), ("PS", at(1441), None), ("QS", at(1450), None))
        + run("no times", ("PN", at(1), None), ("QN", None, at(5)))
    )
    found = journeys.journey_times(spark.createDataFrame(calls, ACTUAL_STOP_TIMES_SCHEMA), stops).orderBy("hour").collect()
    assert {(r["from_station"], r["to_station"]) for r in found} == {("P", "Q")}
    # All three riders until 08:02 take the fast train; the next ones wait until the day after.
    assert sum(r["n_journeys"] for r in found) == 1441 and len(found) == 25
    lengths = sorted([(10 - m) * 60 for m in range(3)] + [(1450 - m) * 60 for m in range(3, 60)])
    assert (found[0]["n_journeys"], found[0]["median_seconds"], found[0]["allow_seconds"]) == (60, lengths[29], lengths[56])
    assert (found[-1]["hour"], found[-1]["n_journeys"], found[-1]["median_seconds"]) == (at(1440), 1, 600)


def test_bad_schedule_rows_are_set_aside_with_the_rules_they_break(spark, scratch):
    stops = [("S", "S", 0.0, 0.0, 1, None), ("SN", "S", 0.0, 0.0, 0, "S"), ("TN", "T", 0.0, 0.0, 0, "T")]
    trips = [("good", "1", "W", None, 0, "1.N"), ("bad", "1", "W", None, 0, "2.N"), ("bare", "1", "W", None, 0, None)]
    calls = [
        ("good", "8:00:00", "08:00:30", "SN", 1), ("good", None, None, "SN", 2), ("good", "25:10:00", "25:10:00", "SN", 3),
        ("bad", None, "09:00:00", "SN", 1), ("bad", "08:59:59", "09:61:00", "SN", 5), ("bad", "09:00:00", "08:59:00", "??", 7),
        ("lost", " 08:00:00", "", "SN", 1),
    ]
    tables = {
        "stops": spark.createDataFrame(stops, STOPS_SCHEMA),
        "trips": spark.createDataFrame(trips, TRIPS_SCHEMA),
        "stop_times": spark.createDataFrame(calls, STOP_TIMES_SCHEMA),
        "shapes": spark.createDataFrame([("1.N", 0.0, 0.0, 0)], SHAPES_SCHEMA),
        "transfers": spark.createDataFrame([("S", "S", 0, None), ("S", "U", 0, None), ("U", "V", 3, None)], TRANSFERS_SCHEMA),
    }
    validated.store_checked(validation.checked_schedule(**tables), scratch)
    rejected = {name: validated.rejected_rows(spark, scratch, name) for name in validation.SUBJECTS}
    assert {tuple(r) for r in validation.broken_rules(rejected).collect()} == {
        ("unknown_reference", "stops", "TN", 1), ("unknown_reference", "trips", "bad", 1), ("unknown_reference", "transfers", "S", 1),
        ("unknown_reference", "transfers", "U", 1), ("unknown_reference", "stop_times", "bad", 1), ("unknown_reference", "stop_times", "lost", 1),
        ("missing_time", "stop_times", "bad", 1), ("unreadable_time", "stop_times", "bad", 1), ("unreadable_time", "stop_times", "lost", 1),
        ("time_reversed", "stop_times", "bad", 2),
    }
    for name, table in tables.items():
        kept = validated.accepted_rows(spark, scratch, name)
        both = kept.unionByName(rejected[name].drop("broken")) if name in rejected else kept
        assert both.exceptAll(table).count() == 0 and both.count() == table.count()
    assert {r["trip_id"] for r in validated.accepted_rows(spark, scratch, "stop_times").collect()} == {"good"}
