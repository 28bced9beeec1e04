-- Time between consecutive trains seen stopped at the same platform.
WITH t AS (
  SELECT DISTINCT last_generated AS updated_at, trip_id, nyc_train_id, start_date, route_id,
         direction, location, location_status, headsign_text, departure_time, underway,
         train_assigned, last_position_update, current_stop_sequence_index, has_delay_alert,
         stop_time_updates
  FROM feed_trips
  WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR')
),
v AS (
  SELECT trip_id, location AS stop_id, updated_at, min(route_id) AS r
  FROM t
  WHERE location_status = 'STOPPED_AT' AND location IS NOT NULL
  GROUP BY trip_id, location, updated_at
),
vis AS (
  SELECT trip_id, stop_id, max(CASE WHEN rn = 1 THEN r END) AS route_id,
         min(updated_at) AS first_seen, max(updated_at) AS last_seen, count(*) AS n_snapshots
  FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, stop_id ORDER BY updated_at) AS rn FROM v)
  GROUP BY trip_id, stop_id
),
w AS (
  SELECT stop_id, trip_id, lag(trip_id) OVER o AS prev_trip_id, first_seen, lag(first_seen) OVER o AS prev_first
  FROM vis WINDOW o AS (PARTITION BY stop_id ORDER BY first_seen, trip_id)
)
SELECT stop_id, trip_id, prev_trip_id, first_seen,
       CAST(epoch(first_seen) - epoch(prev_first) AS BIGINT) AS headway_seconds
FROM w
WHERE prev_first IS NOT NULL
