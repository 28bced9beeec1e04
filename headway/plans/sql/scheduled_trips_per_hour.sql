-- Trip starts and mean scheduled headway per route, direction and clock hour.
WITH f AS (
  SELECT trip_id, CASE WHEN regexp_matches(departure_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$') THEN CAST(regexp_extract(departure_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$', 1) AS INTEGER) * 3600 + CAST(regexp_extract(departure_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$', 2) AS INTEGER) * 60 + CAST(regexp_extract(departure_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$', 3) AS INTEGER) END AS secs
  FROM (SELECT trip_id, departure_time,
               row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS rn
        FROM stop_times)
  WHERE rn = 1
)
SELECT tr.route_id, tr.direction_id, CAST(f.secs // 3600 AS INTEGER) AS hour, count(*) AS n_starts,
       CAST(3600 AS DOUBLE) / count(*) AS mean_headway_seconds
FROM trips tr JOIN f ON f.trip_id = tr.trip_id
WHERE f.secs IS NOT NULL
GROUP BY tr.route_id, tr.direction_id, CAST(f.secs // 3600 AS INTEGER)
