-- Scheduled trips and first and last start per route and direction.
WITH f AS (
  SELECT trip_id, CASE WHEN regexp_matches(departure_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$') THEN CAST(regexp_extract(departure_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$', 1) AS INTEGER) * 3600 + CAST(regexp_extract(departure_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$', 2) AS INTEGER) * 60 + CAST(regexp_extract(departure_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$', 3) AS INTEGER) END AS secs
  FROM (SELECT trip_id, departure_time,
               row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS rn
        FROM stop_times)
  WHERE rn = 1
)
SELECT tr.route_id, tr.direction_id, count(*) AS n_trips,
       CASE WHEN min(f.secs) IS NOT NULL THEN printf('%02d:%02d:%02d', min(f.secs) // 3600, (min(f.secs) % 3600) // 60, min(f.secs) % 60) END AS first_departure,
       CASE WHEN max(f.secs) IS NOT NULL THEN printf('%02d:%02d:%02d', max(f.secs) // 3600, (max(f.secs) % 3600) // 60, max(f.secs) % 60) END AS last_departure
FROM trips tr LEFT JOIN f ON f.trip_id = tr.trip_id
GROUP BY tr.route_id, tr.direction_id
