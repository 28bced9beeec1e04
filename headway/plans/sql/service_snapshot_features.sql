-- Trips listed, underway, alerted and stops left per snapshot time and service.
WITH t AS (
  SELECT DISTINCT last_generated AS updated_at, trip_id, nyc_train_id, start_date, route_id,
         direction, location, location_status, headsign_text, departure_time, underway,
         train_assigned, last_position_update, current_stop_sequence_index, has_delay_alert,
         stop_time_updates
  FROM feed_trips
  WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR')
)
SELECT updated_at, route_id AS service, count(*) AS n_trips,
       count(*) FILTER (WHERE underway IS TRUE) AS n_underway,
       count(*) FILTER (WHERE has_delay_alert IS TRUE) AS n_delay_alerts,
       CAST(coalesce(sum(coalesce(len(stop_time_updates), 0)), 0) AS BIGINT) AS total_stops_left
FROM t
GROUP BY updated_at, route_id
