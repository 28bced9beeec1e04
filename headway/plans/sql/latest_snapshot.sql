-- Rows of each route's newest snapshot within ten minutes of the newest row (all feeds, repeats kept).
WITH t AS (
  SELECT last_generated AS updated_at, trip_id, nyc_train_id, start_date, route_id, direction,
         location, location_status, headsign_text, departure_time, underway, train_assigned,
         last_position_update, current_stop_sequence_index,
         CAST(coalesce(len(stop_time_updates), 0) AS INTEGER) AS num_stops_left,
         has_delay_alert
  FROM feed_trips
),
b AS (SELECT max(updated_at) AS as_of FROM t),
r AS (
  SELECT t.* FROM t, b
  WHERE t.updated_at > b.as_of - INTERVAL 10 MINUTE AND t.updated_at <= b.as_of
),
n AS (SELECT route_id, max(updated_at) AS newest FROM r GROUP BY route_id)
SELECT r.*
FROM r JOIN n ON r.route_id IS NOT DISTINCT FROM n.route_id AND r.updated_at = n.newest
