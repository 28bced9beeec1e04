"""Small hand-built landing rows for unit tests (invented trips, not real feed data)."""

from __future__ import annotations

import datetime as dt

from headway.schemas import LANDING_SCHEMA

T0 = dt.datetime(2026, 1, 5, 8, 0, 0)


def at(minutes: float = 0, seconds: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def update(stop_id, arrival=None, departure=None):
    return {"stop_id": stop_id, "arrival": arrival, "departure": departure}


def trip(
    trip_id="031200_1..N",
    feed_id="1",
    last_generated=T0,
    received_at=None,
    route_id="1",
    direction="N",
    location=None,
    location_status=None,
    underway=True,
    has_delay_alert=False,
    updates=None,
    nyc_train_id="01 0812 242/SFT",
    start_date=dt.date(2026, 1, 5),
):
    return {
        "feed_id": feed_id,
        "last_generated": last_generated,
        "received_at": received_at or last_generated + dt.timedelta(seconds=15),
        "trip_id": trip_id,
        "nyc_train_id": nyc_train_id,
        "start_date": start_date,
        "route_id": route_id,
        "direction": direction,
        "location": location,
        "location_status": location_status,
        "headsign_text": "Somewhere",
        "departure_time": T0,
        "underway": underway,
        "train_assigned": True,
        "last_position_update": last_generated if underway else None,
        "current_stop_sequence_index": 3 if underway else None,
        "has_delay_alert": has_delay_alert,
        "stop_time_updates": updates,
    }


def landed(spark, rows):
    fields = LANDING_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[f] for f in fields) for r in rows], LANDING_SCHEMA)
