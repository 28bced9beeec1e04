-- Realtime trip ids that match no scheduled trip's key.
WITH p AS (
  SELECT trip_id, last_generated, min(route_id) AS r, count(*) AS n
  FROM feed_trips GROUP BY trip_id, last_generated
),
q AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY last_generated DESC) AS rn FROM p),
a AS (
  SELECT trip_id, max(CASE WHEN rn = 1 THEN r END) AS route_id, CAST(sum(n) AS BIGINT) AS n_rows
  FROM q GROUP BY trip_id
),
k AS (SELECT DISTINCT CASE WHEN strpos(trip_id, '_') > 0 THEN substr(trip_id, strpos(trip_id, '_') + 1) END AS trip_key FROM trips WHERE strpos(trip_id, '_') > 0)
SELECT a.trip_id, a.route_id, a.n_rows
FROM a
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.trip_key = a.trip_id)
