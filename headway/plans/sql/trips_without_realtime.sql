-- Scheduled trips due while the eight feeds were observed that never appeared in them.
WITH f AS (
  SELECT trip_id, CASE WHEN regexp_matches(departure_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$') THEN CAST(regexp_extract(departure_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$', 1) AS INTEGER) * 3600 + CAST(regexp_extract(departure_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$', 2) AS INTEGER) * 60 + CAST(regexp_extract(departure_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$', 3) AS INTEGER) END AS secs
  FROM (SELECT trip_id, departure_time,
               row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS rn
        FROM stop_times)
  WHERE rn = 1
),
r AS (SELECT min(last_generated) AS lo, max(last_generated) AS hi FROM feed_trips WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR')),
k AS (
  SELECT tr.trip_id, tr.route_id, tr.direction_id, CASE WHEN strpos(tr.trip_id, '_') > 0 THEN substr(tr.trip_id, strpos(tr.trip_id, '_') + 1) END AS trip_key,
         TIMESTAMP '2026-01-05 00:00:00' + to_seconds(f.secs) AS scheduled_start
  FROM trips tr JOIN f ON f.trip_id = tr.trip_id
  WHERE strpos(tr.trip_id, '_') > 0
)
SELECT k.trip_id, k.route_id, k.direction_id, k.scheduled_start
FROM k, r
WHERE k.scheduled_start >= r.lo AND k.scheduled_start <= r.hi
  AND NOT EXISTS (SELECT 1 FROM feed_trips x WHERE x.feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR') AND x.trip_id = k.trip_key)
