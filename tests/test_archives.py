"""Zip archive sources on archives the tests write themselves."""

import os
import zipfile

import pytest

from headway.schemas import STOP_TIMES_SCHEMA, STOPS_SCHEMA
from headway.sources import archive_csv_scan, archive_members, load_static_tables

# Made-up stop times: reordered header, byte-order mark, CRLF, a quoted comma and a doubled quote.
STOP_TIMES_CSV = (
    "﻿stop_sequence,stop_id,trip_id,departure_time,arrival_time\r\n"
    '1,007,"A_1,2..N",25:10:00,5:01:00\r\n'
    '2,"say ""hi""",NA,,\r\n'
)

STOPS_CSV = "stop_id,stop_name,stop_lat,stop_lon,location_type,parent_station\n00100,Two  Spaces ,40.5,-73.25,1,\n"


def _zip(folder, name, members):
    path = os.path.join(folder, name)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for member, text in members.items():
            zf.writestr(member, text.encode("utf-8"))
    return path


def test_members_are_listed_per_archive(spark, scratch):
    _zip(scratch, "full.zip", {"stops.txt": STOPS_CSV, "stop_times.txt": STOP_TIMES_CSV})
    _zip(scratch, "one.zip", {"stops.txt": STOPS_CSV})
    out = sorted(tuple(r) for r in archive_members(spark, scratch).collect())
    assert out == [("full.zip", "stop_times.txt"), ("full.zip", "stops.txt"), ("one.zip", "stops.txt")]


def test_non_archive_is_an_error(spark, scratch):
    with open(os.path.join(scratch, "notes.txt"), "w") as fh:
        fh.write("not a zip")
    with pytest.raises(Exception, match="not a zip archive"):
        archive_members(spark, scratch).collect()


def test_csv_member_binds_by_header_and_keeps_text(spark, scratch):
    path = _zip(scratch, "s.zip", {"stop_times.txt": STOP_TIMES_CSV})
    out = archive_csv_scan(spark, path, "stop_times.txt", STOP_TIMES_SCHEMA).orderBy("stop_sequence").collect()
    assert [tuple(r) for r in out] == [
        ("A_1,2..N", "5:01:00", "25:10:00", "007", 1),
        ("NA", None, None, 'say "hi"', 2),
    ]


def test_missing_member_names_archive_and_member(spark, scratch):
    path = _zip(scratch, "s.zip", {"stops.txt": STOPS_CSV})
    with pytest.raises(Exception, match="s.zip has no member stop_times.txt"):
        archive_csv_scan(spark, path, "stop_times.txt", STOP_TIMES_SCHEMA).collect()


def test_bad_number_is_an_error(spark, scratch):
    path = _zip(scratch, "s.zip", {"stops.txt": STOPS_CSV.replace(",1,\n", ",abc,\n")})
    with pytest.raises(Exception, match="does not fit"):
        archive_csv_scan(spark, path, "stops.txt", STOPS_SCHEMA).collect()


def test_load_static_tables_types_and_replaces(spark, scratch):
    path = _zip(scratch, "s.zip", {"stops.txt": STOPS_CSV, "stop_times.txt": STOP_TIMES_CSV})
    root = os.path.join(scratch, "warehouse")
    tables = load_static_tables(spark, path, root)
    stops = tables["raw_stops"].collect()
    assert [tuple(r) for r in stops] == [("00100", "Two  Spaces ", 40.5, -73.25, 1, None)]
    tables = load_static_tables(spark, path, root)
    assert tables["raw_stop_times"].count() == 2


def test_archive_to_views_builds_and_exposes_everything(spark, scratch):
    from headway.sinks.warehouse import archive_to_views
    from tests.rows import at, landed, trip, update

    stop_times = "trip_id,arrival_time,departure_time,stop_id,stop_sequence\nW_1_A..N,08:00:00,08:00:00,00100,1\n"
    path = _zip(scratch, "s.zip", {"stops.txt": STOPS_CSV, "stop_times.txt": stop_times})
    polls = landed(spark, [trip(updates=[update("00100", at(1)), update("zz", at(3))]), trip(trip_id="idle", underway=False)])
    counts = {r["view_name"]: r["n_rows"] for r in archive_to_views(spark, path, polls, os.path.join(scratch, "wh")).collect()}
    assert counts == {"stg_stops": 1, "stg_trips": 1, "stg_route_stops": 1, "stg_stop_time_updates": 2}


def test_whole_schedule_archive_loads_every_member(spark, scratch):
    from headway.schemas import SCHEDULE_MEMBERS

    members = {
        "stops.txt": STOPS_CSV,
        "stop_times.txt": STOP_TIMES_CSV,
        "trips.txt": "route_id,trip_id,service_id,trip_headsign,direction_id,shape_id\nA,W_1_A..N,Weekday,Far Rock,0,A.N\n",
        "shapes.txt": "shape_id,shape_pt_sequence,shape_pt_lat,shape_pt_lon\nA.N,0,40.5,-73.25\n",
        "transfers.txt": "from_stop_id,to_stop_id,transfer_type,min_transfer_time\n00100,00100,2,180\n00100,00200,2,\n",
    }
    path = _zip(scratch, "gtfs.zip", members)
    loaded = load_static_tables(spark, path, os.path.join(scratch, "wh"), SCHEDULE_MEMBERS)
    assert {name: df.count() for name, df in loaded.items()} == {
        "raw_stops": 1,
        "raw_stop_times": 2,
        "raw_schedule_trips": 1,
        "raw_shapes": 1,
        "raw_transfers": 2,
    }
    assert [tuple(r) for r in loaded["raw_transfers"].orderBy("to_stop_id").collect()] == [
        ("00100", "00100", 2, 180),
        ("00100", "00200", 2, None),
    ]


@pytest.mark.parametrize("chunk_bytes", [7, 64, 1 << 20])
def test_chunked_parse_keeps_quoted_line_breaks(spark, scratch, chunk_bytes):
    # Made-up stops: quoted names with a comma, a doubled quote and a line break inside quotes.
    text = (
        "stop_id,stop_name,stop_lat,stop_lon,location_type,parent_station\r\n"
        '001,"Alpha, North",40.5,-73.25,1,\r\n'
        '002,"Say ""hi""",40.5,-73.25,0,001\r\n'
        '003,"Two\nLines",40.5,-73.25,0,001\r\n'
        + "".join(f"{i:03d},Plain {i},40.0,-74.0,1,\r\n" for i in range(4, 60))
    )
    path = _zip(scratch, "s.zip", {"stops.txt": text})
    out = archive_csv_scan(spark, path, "stops.txt", STOPS_SCHEMA, chunk_bytes=chunk_bytes).collect()
    names = {r["stop_id"]: r["stop_name"] for r in out}
    assert len(out) == 59
    assert names["001"] == "Alpha, North" and names["002"] == 'Say "hi"' and names["003"] == "Two\nLines"
    assert names["059"] == "Plain 59"
