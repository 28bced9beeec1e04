-- First and newest predicted arrival per trip run and stop, and how far it moved.
WITH t AS (
  SELECT DISTINCT last_generated AS updated_at, trip_id, nyc_train_id, start_date, route_id,
         direction, location, location_status, headsign_text, departure_time, underway,
         train_assigned, last_position_update, current_stop_sequence_index, has_delay_alert,
         stop_time_updates
  FROM feed_trips
  WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR')
),
p AS (
  SELECT updated_at, trip_id, run_date, route_id, x.stop_id AS stop_id, x.arrival AS arrival
  FROM (SELECT updated_at, trip_id, coalesce(start_date, CAST(updated_at AS DATE)) AS run_date, route_id, unnest(stop_time_updates) AS x FROM t)
  WHERE x.arrival IS NOT NULL
),
s AS (
  SELECT trip_id, run_date, stop_id, updated_at, min(arrival) AS lo, max(arrival) AS hi, max(route_id) AS r
  FROM p GROUP BY trip_id, run_date, stop_id, updated_at
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id, run_date, stop_id ORDER BY updated_at) AS first_rn,
            row_number() OVER (PARTITION BY trip_id, run_date, stop_id ORDER BY updated_at DESC) AS last_rn
  FROM s
)
SELECT trip_id, run_date, stop_id, max(CASE WHEN last_rn = 1 THEN r END) AS route_id,
       max(CASE WHEN first_rn = 1 THEN lo END) AS first_predicted,
       max(CASE WHEN last_rn = 1 THEN hi END) AS last_predicted,
       count(*) AS n_snapshots,
       CAST(epoch(max(CASE WHEN last_rn = 1 THEN hi END)) - epoch(max(CASE WHEN first_rn = 1 THEN lo END)) AS BIGINT) AS drift_seconds
FROM o
GROUP BY trip_id, run_date, stop_id
