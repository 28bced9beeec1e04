-- Every landed trip row with its five-minute window and partition key.
WITH t AS (SELECT last_generated AS updated_at, * EXCLUDE (last_generated) FROM feed_trips)
SELECT updated_at, trip_id, nyc_train_id, start_date, route_id, direction, location,
       location_status, headsign_text, departure_time, underway, train_assigned,
       last_position_update, current_stop_sequence_index,
       CAST(coalesce(len(stop_time_updates), 0) AS INTEGER) AS num_stops_left, has_delay_alert,
       CASE WHEN updated_at >= TIMESTAMP '2026-01-01 00:00:00' THEN time_bucket(INTERVAL 5 MINUTE, updated_at, TIMESTAMP '2026-01-01 00:00:00') END AS window_start,
       CASE WHEN updated_at >= TIMESTAMP '2026-01-01 00:00:00' THEN time_bucket(INTERVAL 5 MINUTE, updated_at, TIMESTAMP '2026-01-01 00:00:00') END + INTERVAL 5 MINUTE AS window_end,
       strftime(CASE WHEN updated_at >= TIMESTAMP '2026-01-01 00:00:00' THEN time_bucket(INTERVAL 5 MINUTE, updated_at, TIMESTAMP '2026-01-01 00:00:00') END, '%Y-%m-%d-%H:%M') AS partition_key
FROM t
