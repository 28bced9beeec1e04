-- Where every train is now: newest snapshot per route within ten minutes of the
-- newest feed time, underway trips only, with the name of the stop at `location`.
WITH t AS (
  SELECT DISTINCT last_generated AS updated_at, trip_id, nyc_train_id, start_date, route_id,
         direction, location, location_status, headsign_text, departure_time, underway,
         train_assigned, last_position_update, current_stop_sequence_index, has_delay_alert,
         stop_time_updates
  FROM feed_trips
  WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR')
),
b AS (SELECT max(updated_at) AS as_of FROM t),
r AS (
  SELECT t.* FROM t, b
  WHERE t.updated_at > b.as_of - INTERVAL 10 MINUTE AND t.updated_at <= b.as_of
),
n AS (SELECT route_id, max(updated_at) AS newest FROM r GROUP BY route_id)
SELECT DISTINCT r.updated_at, r.trip_id, r.route_id, r.direction, r.location,
       r.location_status, s.stop_name
FROM r
JOIN n ON r.route_id IS NOT DISTINCT FROM n.route_id AND r.updated_at = n.newest
LEFT JOIN stops s ON s.stop_id = r.location
WHERE r.underway
