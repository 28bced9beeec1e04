-- First and last appearance, snapshots, first underway time and alerts per trip.
WITH t AS (
  SELECT DISTINCT last_generated AS updated_at, trip_id, nyc_train_id, start_date, route_id,
         direction, location, location_status, headsign_text, departure_time, underway,
         train_assigned, last_position_update, current_stop_sequence_index, has_delay_alert,
         stop_time_updates
  FROM feed_trips
  WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR')
),
p AS (
  SELECT trip_id, updated_at, min(route_id) AS r, bool_or(underway IS TRUE) AS u,
         bool_or(has_delay_alert IS TRUE) AS a
  FROM t GROUP BY trip_id, updated_at
),
q AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) AS rn FROM p)
SELECT trip_id, max(CASE WHEN rn = 1 THEN r END) AS route_id, min(updated_at) AS first_seen,
       max(updated_at) AS last_seen, count(*) AS n_snapshots,
       min(CASE WHEN u THEN updated_at END) AS first_underway, bool_or(a) AS ever_alerted
FROM q
GROUP BY trip_id
