-- Landed trip entities projected to the fixed raw_trips columns and types.
SELECT last_generated AS updated_at, trip_id, nyc_train_id, start_date, route_id, direction,
       location, location_status, headsign_text, departure_time, underway, train_assigned,
       last_position_update, current_stop_sequence_index,
       CAST(coalesce(len(stop_time_updates), 0) AS INTEGER) AS num_stops_left,
       has_delay_alert
FROM feed_trips
