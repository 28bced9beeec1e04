"""Approximate and learned results checked against brute force and held-out labels."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from headway.operators.sequence import with_previous
from headway.plans import feeds
from tests.conftest import tables_dir


def _rank_ok(values, q, got):
    """``got`` is a value whose rank is within 1% of n of the exact percentile rank."""
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    slack = max(1, 0.01 * n)
    return lo - slack <= target <= hi + slack


def test_segment_travel_times_within_rank_error(spark):
    tables = tables_dir("sf0.01")
    visits = feeds.observed_stop_visits(spark, tables).collect()
    by_trip = defaultdict(list)
    for v in visits:
        by_trip[v["trip_id"]].append(v)
    exact = defaultdict(list)
    for trip_visits in by_trip.values():
        trip_visits.sort(key=lambda v: (v["first_seen"], v["stop_id"]))
        for a, b in zip(trip_visits, trip_visits[1:]):
            exact[(a["route_id"], a["stop_id"], b["stop_id"])].append(int((b["first_seen"] - a["last_seen"]).total_seconds()))
    rows = feeds.segment_travel_times(spark, tables).collect()
    assert len(rows) == len(exact)
    for r in rows:
        vals = exact[(r["route_id"], r["from_stop"], r["to_stop"])]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, 0.5, r["p50_seconds"]) and _rank_ok(vals, 0.9, r["p90_seconds"])


def test_bucketed_previous_equals_plain_lag(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    data = [
        (rng.choice(["hot", "hot", "hot", "a", "b", None]), base + dt.timedelta(minutes=rng.randrange(0, 6 * 1440)), f"t{i % 40}")
        for i in range(600)
    ]
    df = spark.createDataFrame(data, "k string, ts timestamp_ntz, t string")
    day = F.date_trunc("day", "ts")
    got = with_previous(df, ["k"], ["ts", "t"], ["t", "ts"], day)
    w = Window.partitionBy("k").orderBy("ts", "t")
    want = df.withColumn("prev_t", F.lag("t").over(w)).withColumn("prev_ts", F.lag("ts").over(w))
    cols = ["k", "ts", "t", "prev_t", "prev_ts"]
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == sorted(map(tuple, want.select(cols).collect()), key=str)


def test_sliced_sessions_equal_plain_sessions(spark):
    from headway.operators.sequence import session_spans

    rng = random.Random(5)
    base = dt.datetime(2026, 1, 1, 22, 0)
    data = set()
    for key in ["hot", "a", "b"]:
        t = base
        for _ in range(300 if key == "hot" else 60):
            t += dt.timedelta(seconds=rng.choice([30, 60, 90, 400, 700, 3000]))
            data.add((key, t))
    df = spark.createDataFrame(sorted(data), "k string, ts timestamp_ntz")
    got = session_spans(df, ["k"], "ts", 600, F.date_trunc("day", "ts"))
    w = Window.partitionBy("k").orderBy("ts")
    prev = F.lag("ts").over(w)
    flagged = df.withColumn("_s", F.when(prev.isNull() | ((F.col("ts") - prev).cast("long") > 600), F.col("ts")))
    want = flagged.withColumn("session_start", F.max("_s").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    want = want.groupBy("k", "session_start").agg(F.max("ts"), F.count("*"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
