-- Sessions of each trip's appearances separated by gaps over ten minutes.
WITH s AS (SELECT DISTINCT trip_id, last_generated FROM feed_trips WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR')),
g AS (
  SELECT *, CASE WHEN lag(last_generated) OVER w IS NULL
                   OR last_generated > lag(last_generated) OVER w + INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS nw
  FROM s WINDOW w AS (PARTITION BY trip_id ORDER BY last_generated)
),
h AS (SELECT *, sum(nw) OVER (PARTITION BY trip_id ORDER BY last_generated ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT trip_id, min(last_generated) AS session_start, max(last_generated) AS session_end, count(*) AS n_snapshots
FROM h
GROUP BY trip_id, sid
