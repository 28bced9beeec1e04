"""Every ready-made job by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from headway.plans import feeds, lateness, realtime, schedule, storage, timetable, windows

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "scan_snapshots": realtime.scan_snapshots,
    "flatten_trips": realtime.flatten_trips,
    "flatten_stop_updates": realtime.flatten_stop_updates,
    "endpoint_stop_updates": realtime.endpoint_stop_updates,
    "trip_summary": realtime.trip_summary,
    "conform_schema": realtime.conform_schema,
    "underway_trips": realtime.underway_trips,
    "latest_snapshot": realtime.latest_snapshot,
    "current_train_locations": realtime.current_train_locations,
    "service_snapshot_features": realtime.service_snapshot_features,
    "stop_arrival_board": realtime.stop_arrival_board,
    "stations": realtime.stations,
    "platform_station_names": realtime.platform_station_names,
    "stop_updates_with_stops": realtime.stop_updates_with_stops,
    "stop_times_matching": schedule.stop_times_matching,
    "with_trip_key": schedule.with_trip_key,
    "route_stops": schedule.route_stops,
    "shape_points_with_stations": schedule.shape_points_with_stations,
    "shape_stations": schedule.shape_stations,
    "preview": schedule.preview,
    "scheduled_service_span": schedule.scheduled_service_span,
    "scheduled_trips_per_hour": schedule.scheduled_trips_per_hour,
    "route_stop_patterns": schedule.route_stop_patterns,
    "station_transfer_distance": schedule.station_transfer_distance,
    "distinct_snapshots": feeds.distinct_snapshots,
    "feed_freshness": feeds.feed_freshness,
    "late_landings": feeds.late_landings,
    "duplicate_entities": feeds.duplicate_entities,
    "approx_distinct_trips_per_window": feeds.approx_distinct_trips_per_window,
    "service_hourly_rollup": feeds.service_hourly_rollup,
    "unknown_stop_references": feeds.unknown_stop_references,
    "delay_alert_rate": feeds.delay_alert_rate,
    "trip_lifecycle": feeds.trip_lifecycle,
    "trip_presence_sessions": feeds.trip_presence_sessions,
    "realtime_trips_not_in_schedule": feeds.realtime_trips_not_in_schedule,
    "trips_without_realtime": feeds.trips_without_realtime,
    "observed_stop_visits": feeds.observed_stop_visits,
    "observed_headways": feeds.observed_headways,
    "segment_travel_times": feeds.segment_travel_times,
    "dwell_times": feeds.dwell_times,
    "route_bunching": feeds.route_bunching,
    "bunching_vs_schedule": feeds.bunching_vs_schedule,
    "service_gaps": feeds.service_gaps,
    "trip_schedule_lateness": lateness.trip_schedule_lateness,
    "route_window_lateness": lateness.route_window_lateness,
    "approx_lateness_quantiles": lateness.approx_lateness_quantiles,
    "prediction_drift": lateness.prediction_drift,
    "schedule_adherence": lateness.schedule_adherence,
    "prediction_accuracy": lateness.prediction_accuracy,
    "lateness_forecast": lateness.lateness_forecast,
    "delay_alert_model": lateness.delay_alert_model,
    "assign_windows": windows.assign_windows,
    "window_calendar": windows.window_calendar,
    "replace_table": storage.replace_table,
    "replace_partitions": storage.replace_partitions,
    "ingest_windows": storage.ingest_windows,
    "staging_views": storage.staging_views,
    "actual_stop_times": timetable.actual_stop_times,
    "segment_speeds": timetable.segment_speeds,
    "service_scorecard": timetable.service_scorecard,
    "train_map": timetable.train_map,
    "journey_times": timetable.journey_times,
    "delay_incidents": timetable.delay_incidents,
    "validate_schedule": storage.validate_schedule,
    "earliest_arrivals": timetable.earliest_arrivals,
    "transfer_walk_times": timetable.transfer_walk_times,
    "service_trend_features": timetable.service_trend_features,
    "arrival_correction_model": timetable.arrival_correction_model,
    "train_position_history": timetable.train_position_history,
}


def describe(name: str) -> str:
    """First line of a job's description."""
    doc = JOBS[name].__doc__ or ""
    return doc.strip().splitlines()[0] if doc.strip() else ""
