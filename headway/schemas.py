"""Fixed schemas of the landing format, the raw realtime tables and the GTFS tables.

Types are declared rather than inferred: ids keep their leading zeros, GTFS
clock values past 24:00:00 stay text, and realtime times are wall-clock UTC
values stored as ``timestamp_ntz`` so nothing shifts with the session zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight realtime feeds the ingest job polls.
DEFAULT_FEEDS: tuple[str, ...] = ("1", "A", "B", "G", "J", "L", "N", "SIR")

STOP_TIME_UPDATE = T.StructType(
    [
        T.StructField("stop_id", T.StringType()),
        T.StructField("arrival", T.TimestampNTZType()),
        T.StructField("departure", T.TimestampNTZType()),
    ]
)

# Trip attributes carried by every trip entity of a feed snapshot, in order.
TRIP_FIELDS = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("nyc_train_id", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("location_status", T.StringType()),
        T.StructField("headsign_text", T.StringType()),
        T.StructField("departure_time", T.TimestampNTZType()),
        T.StructField("underway", T.BooleanType()),
        T.StructField("train_assigned", T.BooleanType()),
        T.StructField("last_position_update", T.TimestampNTZType()),
        T.StructField("current_stop_sequence_index", T.IntegerType()),
        T.StructField("has_delay_alert", T.BooleanType()),
    ]
)

TRIP_COLUMNS: list[str] = [f.name for f in TRIP_FIELDS.fields]

# One landed trip entity: which feed, the feed's own snapshot time, when the
# poll landed, the trip attributes and the remaining stop predictions in order.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.StringType()),
        T.StructField("last_generated", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        *TRIP_FIELDS.fields,
        T.StructField("stop_time_updates", T.ArrayType(STOP_TIME_UPDATE)),
    ]
)

# One feed snapshot as a single record: the feed, its generation time and
# every trip entity it lists (the nested landing layout).
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.StringType()),
        T.StructField("last_generated", T.TimestampNTZType()),
        T.StructField(
            "trips",
            T.ArrayType(
                T.StructType([*TRIP_FIELDS.fields, T.StructField("stop_time_updates", T.ArrayType(STOP_TIME_UPDATE))])
            ),
        ),
    ]
)

# Columns that identify the content of a trip entity within a snapshot.
CONTENT_COLUMNS: list[str] = ["last_generated", *TRIP_COLUMNS, "stop_time_updates"]

RAW_TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("nyc_train_id", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("location_status", T.StringType()),
        T.StructField("headsign_text", T.StringType()),
        T.StructField("departure_time", T.TimestampNTZType()),
        T.StructField("underway", T.BooleanType()),
        T.StructField("train_assigned", T.BooleanType()),
        T.StructField("last_position_update", T.TimestampNTZType()),
        T.StructField("current_stop_sequence_index", T.IntegerType()),
        T.StructField("num_stops_left", T.IntegerType()),
        T.StructField("has_delay_alert", T.BooleanType()),
    ]
)

RAW_TRIPS_COLUMNS: list[str] = [f.name for f in RAW_TRIPS_SCHEMA.fields]

RAW_STOP_TIME_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("arrival", T.TimestampNTZType()),
        T.StructField("departure", T.TimestampNTZType()),
    ]
)

RAW_STOP_TIME_UPDATES_COLUMNS: list[str] = [f.name for f in RAW_STOP_TIME_UPDATES_SCHEMA.fields]

# GTFS static tables with the types this library stores them under.
STOPS_SCHEMA = T.StructType(
    [
        T.StructField("stop_id", T.StringType()),
        T.StructField("stop_name", T.StringType()),
        T.StructField("stop_lat", T.DoubleType()),
        T.StructField("stop_lon", T.DoubleType()),
        T.StructField("location_type", T.IntegerType()),
        T.StructField("parent_station", T.StringType()),
    ]
)

STOP_TIMES_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("arrival_time", T.StringType()),
        T.StructField("departure_time", T.StringType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("stop_sequence", T.IntegerType()),
    ]
)

TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("service_id", T.StringType()),
        T.StructField("trip_headsign", T.StringType()),
        T.StructField("direction_id", T.IntegerType()),
        T.StructField("shape_id", T.StringType()),
    ]
)

SHAPES_SCHEMA = T.StructType(
    [
        T.StructField("shape_id", T.StringType()),
        T.StructField("shape_pt_lat", T.DoubleType()),
        T.StructField("shape_pt_lon", T.DoubleType()),
        T.StructField("shape_pt_sequence", T.IntegerType()),
    ]
)

TRANSFERS_SCHEMA = T.StructType(
    [
        T.StructField("from_stop_id", T.StringType()),
        T.StructField("to_stop_id", T.StringType()),
        T.StructField("transfer_type", T.IntegerType()),
        T.StructField("min_transfer_time", T.IntegerType()),
    ]
)

# Stored timetables and positions of runs, by service date.
ACTUAL_STOP_TIMES_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("stop_order", T.IntegerType()),
        T.StructField("arrival", T.TimestampNTZType()),
        T.StructField("departure", T.TimestampNTZType()),
    ]
)
POSITION_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("location", T.StringType()),
        T.StructField("location_status", T.StringType()),
        T.StructField("snapshots", T.ArrayType(T.TimestampNTZType())),
    ]
)

# Schedule archive member for each static table, with its stored schema.
STATIC_MEMBERS: dict[str, tuple[str, T.StructType]] = {
    "raw_stops": ("stops.txt", STOPS_SCHEMA),
    "raw_stop_times": ("stop_times.txt", STOP_TIMES_SCHEMA),
}

# The schedule members the exploration work reads, for loading a whole archive.
SCHEDULE_MEMBERS: dict[str, tuple[str, T.StructType]] = {
    **STATIC_MEMBERS,
    "raw_schedule_trips": ("trips.txt", TRIPS_SCHEMA),
    "raw_shapes": ("shapes.txt", SHAPES_SCHEMA),
    "raw_transfers": ("transfers.txt", TRANSFERS_SCHEMA),
}

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "feed_trips": LANDING_SCHEMA,
    "stops": STOPS_SCHEMA,
    "stop_times": STOP_TIMES_SCHEMA,
    "trips": TRIPS_SCHEMA,
    "shapes": SHAPES_SCHEMA,
    "transfers": TRANSFERS_SCHEMA,
}
