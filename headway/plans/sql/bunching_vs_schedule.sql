-- Consecutive trains of a route and direction at a platform closer than half the scheduled mean headway of that hour.
WITH t AS (
  SELECT DISTINCT last_generated AS updated_at, trip_id, nyc_train_id, start_date, route_id,
         direction, location, location_status, headsign_text, departure_time, underway,
         train_assigned, last_position_update, current_stop_sequence_index, has_delay_alert,
         stop_time_updates
  FROM feed_trips
  WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR')
),
v AS (
  SELECT trip_id, coalesce(start_date, CAST(updated_at AS DATE)) AS run_date, location AS stop_id, updated_at, min(route_id) AS r, min(direction) AS d
  FROM t
  WHERE location_status = 'STOPPED_AT' AND location IS NOT NULL
  GROUP BY trip_id, run_date, location, updated_at
),
vis AS (
  SELECT trip_id, run_date, stop_id, max(CASE WHEN rn = 1 THEN r END) AS route_id,
         max(CASE WHEN rn = 1 THEN d END) AS direction, min(updated_at) AS first_seen
  FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, run_date, stop_id ORDER BY updated_at) AS rn FROM v)
  GROUP BY trip_id, run_date, stop_id
),
f AS (
  SELECT trip_id, CASE WHEN regexp_matches(departure_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$') THEN CAST(regexp_extract(departure_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$', 1) AS INTEGER) * 3600 + CAST(regexp_extract(departure_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$', 2) AS INTEGER) * 60 + CAST(regexp_extract(departure_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$', 3) AS INTEGER) END AS secs
  FROM (SELECT trip_id, departure_time,
               row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS rn
        FROM stop_times)
  WHERE rn = 1
),
h AS (
  SELECT tr.service_id, tr.route_id, CASE tr.direction_id WHEN 0 THEN 'N' WHEN 1 THEN 'S' END AS direction,
         CAST(f.secs // 3600 AS INTEGER) AS hour, CAST(3600 AS DOUBLE) / count(*) AS scheduled_headway_seconds
  FROM trips tr JOIN f ON f.trip_id = tr.trip_id
  WHERE f.secs IS NOT NULL
  GROUP BY ALL
),
w AS (
  SELECT stop_id, route_id, direction, trip_id, run_date, lag(trip_id) OVER o AS prev_trip_id, first_seen,
         lag(first_seen) OVER o AS prev_first
  FROM vis WINDOW o AS (PARTITION BY stop_id, route_id, direction ORDER BY first_seen, trip_id, run_date)
)
SELECT w.stop_id, w.route_id, w.direction, w.trip_id, w.prev_trip_id, w.first_seen,
       CAST(epoch(w.first_seen) - epoch(w.prev_first) AS BIGINT) AS headway_seconds,
       h.scheduled_headway_seconds
FROM w JOIN h
  ON h.service_id = CASE isodow(w.run_date) WHEN 6 THEN 'Saturday' WHEN 7 THEN 'Sunday' ELSE 'Weekday' END
 AND h.route_id = w.route_id AND h.direction = w.direction
 AND h.hour = CAST(floor((epoch(w.first_seen) - epoch(CAST(w.run_date AS TIMESTAMP))) / 3600) AS INTEGER)
WHERE w.prev_first IS NOT NULL
  AND epoch(w.first_seen) - epoch(w.prev_first) < h.scheduled_headway_seconds * 0.5
