-- Polls, snapshots, stale polls and the longest gap between snapshots per feed and window.
WITH p AS (SELECT DISTINCT feed_id, last_generated, received_at FROM feed_trips),
s AS (SELECT feed_id, last_generated, count(*) AS n_polls FROM p GROUP BY feed_id, last_generated),
g AS (
  SELECT *,
         CAST(epoch(last_generated) - epoch(lag(last_generated) OVER (PARTITION BY feed_id ORDER BY last_generated)) AS BIGINT) AS gap,
         strftime(CASE WHEN last_generated >= TIMESTAMP '2026-01-01 00:00:00' THEN time_bucket(INTERVAL 5 MINUTE, last_generated, TIMESTAMP '2026-01-01 00:00:00') END, '%Y-%m-%d-%H:%M') AS partition_key
  FROM s
)
SELECT feed_id, partition_key, CAST(sum(n_polls) AS BIGINT) AS n_polls, count(*) AS n_snapshots,
       CAST(sum(n_polls) - count(*) AS BIGINT) AS n_stale_polls, max(gap) AS max_gap_seconds
FROM g
GROUP BY feed_id, partition_key
