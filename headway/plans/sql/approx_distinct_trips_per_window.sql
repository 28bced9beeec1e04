-- Distinct trips (exact) and rows per feed and window.
SELECT feed_id, strftime(CASE WHEN last_generated >= TIMESTAMP '2026-01-01 00:00:00' THEN time_bucket(INTERVAL 5 MINUTE, last_generated, TIMESTAMP '2026-01-01 00:00:00') END, '%Y-%m-%d-%H:%M') AS partition_key,
       count(DISTINCT trip_id) AS approx_trips, count(*) AS n_rows
FROM feed_trips
GROUP BY ALL
