-- How long trains stood at each platform (last minus first stopped sighting), per route and stop.
WITH t AS (
  SELECT DISTINCT last_generated AS updated_at, trip_id, nyc_train_id, start_date, route_id,
         direction, location, location_status, headsign_text, departure_time, underway,
         train_assigned, last_position_update, current_stop_sequence_index, has_delay_alert,
         stop_time_updates
  FROM feed_trips
  WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR')
),
v AS (
  SELECT trip_id, coalesce(start_date, CAST(updated_at AS DATE)) AS run_date, location AS stop_id, updated_at, min(route_id) AS r
  FROM t
  WHERE location_status = 'STOPPED_AT' AND location IS NOT NULL
  GROUP BY trip_id, run_date, location, updated_at
),
vis AS (
  SELECT trip_id, run_date, stop_id, max(CASE WHEN rn = 1 THEN r END) AS route_id,
         min(updated_at) AS first_seen, max(updated_at) AS last_seen, count(*) AS n_snapshots
  FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, run_date, stop_id ORDER BY updated_at) AS rn FROM v)
  GROUP BY trip_id, run_date, stop_id
)
SELECT route_id, stop_id, count(*) AS n_visits,
       avg(epoch(last_seen) - epoch(first_seen)) AS avg_dwell_seconds,
       CAST(max(epoch(last_seen) - epoch(first_seen)) AS BIGINT) AS max_dwell_seconds
FROM vis
GROUP BY route_id, stop_id
