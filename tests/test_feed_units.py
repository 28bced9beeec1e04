"""Feed-health, session and network laws on small hand-built inputs (invented polls and routes)."""

import datetime as dt
import random
from collections import defaultdict, deque

from headway.operators import feeds, network, trips
from tests.rows import landed, trip

BASE = dt.datetime(2026, 1, 5, 8, 0, 10)


def test_duplicates_are_counted_within_one_landing(spark):
    poll = [trip(trip_id="a", last_generated=BASE), trip(trip_id="a", last_generated=BASE), trip(trip_id="b", last_generated=BASE)]
    twice = poll + poll  # the same poll landed twice, same received_at
    out = [(r["trip_id"], r["n_listed"]) for r in feeds.duplicate_entities(landed(spark, twice)).collect()]
    assert out == [("a", 2)]


def test_late_landings_respect_grace(spark):
    lg = dt.datetime(2026, 1, 5, 8, 3, 0)
    rows = [
        trip(trip_id="on_time", last_generated=lg, received_at=dt.datetime(2026, 1, 5, 8, 4, 59)),
        trip(trip_id="at_end", last_generated=lg, received_at=dt.datetime(2026, 1, 5, 8, 5, 0)),
        trip(trip_id="late", last_generated=lg, received_at=dt.datetime(2026, 1, 5, 8, 20, 0)),
    ]
    df = landed(spark, rows)
    out = sorted((r["seconds_late"], r["partition_key"]) for r in feeds.late_landings(df).collect())
    assert out == [(0, "2026-01-05-08:00"), (900, "2026-01-05-08:00")]
    assert feeds.late_landings(df, grace_seconds=60).count() == 1


def test_freshness_gap_is_null_for_a_feeds_first_snapshot(spark):
    rows = [
        trip(last_generated=BASE),
        trip(last_generated=BASE + dt.timedelta(seconds=30)),
        trip(last_generated=BASE + dt.timedelta(seconds=30), received_at=BASE + dt.timedelta(seconds=75)),
        trip(last_generated=BASE + dt.timedelta(minutes=9)),
    ]
    out = {r["partition_key"]: tuple(r)[2:] for r in feeds.feed_freshness(landed(spark, rows)).collect()}
    assert out == {"2026-01-05-08:00": (3, 2, 1, 30), "2026-01-05-08:05": (1, 1, 0, 510)}


def test_session_gap_must_exceed_the_threshold(spark):
    times = [BASE, BASE + dt.timedelta(minutes=10), BASE + dt.timedelta(minutes=20, seconds=1)]
    rows = [trip(trip_id="t", last_generated=t) for t in times]
    out = sorted((r["session_start"], r["n_snapshots"]) for r in trips.trip_presence_sessions(landed(spark, rows)).collect())
    assert out == [(times[0], 2), (times[2], 1)]


def _brute_force(pairs, origin):
    routes_at = defaultdict(set)
    stations_on = defaultdict(set)
    for r, s in pairs:
        routes_at[s].add(r)
        stations_on[r].add(s)
    best = {origin: 0}
    queue = deque([origin])
    while queue:
        s = queue.popleft()
        for r in routes_at[s]:
            for t in stations_on[r]:
                if t not in best:
                    best[t] = best[s] + 1
                    queue.append(t)
    return best


def test_transfer_distance_matches_breadth_first_search(spark):
    rng = random.Random(11)
    pairs = sorted({(f"R{rng.randrange(12)}", f"S{rng.randrange(40):02d}") for _ in range(70)})
    df = spark.createDataFrame(pairs, "route_id string, station_id string")
    origin = pairs[0][1]
    got = {r["station_id"]: r["boardings"] for r in network.station_transfer_distance(df, origin).collect()}
    assert got == _brute_force(pairs, origin)
