-- Endpoint predictions of every landed entity with the name and type of their stop.
WITH u AS (
  SELECT f.last_generated AS updated_at, f.trip_id, u.stop_id, u.arrival, u.departure,
         u.pos, len(f.stop_time_updates) AS n
  FROM feed_trips f,
       LATERAL (
         SELECT x.stop_id, x.arrival, x.departure, i - 1 AS pos
         FROM (SELECT unnest(f.stop_time_updates) AS x,
                      generate_subscripts(f.stop_time_updates, 1) AS i)
       ) u
)
SELECT u.updated_at, u.trip_id, u.stop_id, u.arrival, u.departure, s.stop_name, s.location_type
FROM u LEFT JOIN stops s ON s.stop_id = u.stop_id
WHERE u.pos = 0 OR u.pos = u.n - 1
