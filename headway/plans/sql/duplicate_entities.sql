-- Trips listed more than once within one landing of a poll.
WITH c AS (
  SELECT feed_id, last_generated, received_at, trip_id, count(*) AS n
  FROM feed_trips GROUP BY feed_id, last_generated, received_at, trip_id
),
m AS (SELECT *, min(n) OVER (PARTITION BY feed_id, last_generated, received_at) AS landings FROM c)
SELECT feed_id, last_generated, received_at, trip_id, CAST(n // landings AS BIGINT) AS n_listed
FROM m
WHERE n // landings > 1
