-- First and last stop prediction of every landed trip entity, chosen by position.
WITH u AS (
  SELECT f.last_generated AS updated_at, f.trip_id, u.stop_id, u.arrival, u.departure,
         CAST(u.pos AS INTEGER) AS pos, len(f.stop_time_updates) AS n
  FROM feed_trips f,
       LATERAL (
         SELECT x.stop_id, x.arrival, x.departure, i - 1 AS pos
         FROM (SELECT unnest(f.stop_time_updates) AS x,
                      generate_subscripts(f.stop_time_updates, 1) AS i)
       ) u
)
SELECT updated_at, trip_id, stop_id, arrival, departure, pos
FROM u
WHERE pos = 0 OR pos = n - 1
