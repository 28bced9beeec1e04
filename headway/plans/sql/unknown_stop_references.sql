-- Stop ids named by positions or predictions with no stops row.
WITH r AS (
  SELECT location AS stop_id, 1 AS l, 0 AS u, last_generated FROM feed_trips WHERE location IS NOT NULL
  UNION ALL
  SELECT x.stop_id, 0, 1, last_generated
  FROM (SELECT unnest(stop_time_updates) AS x, last_generated FROM feed_trips)
  WHERE x.stop_id IS NOT NULL
)
SELECT stop_id, CAST(sum(l) AS BIGINT) AS n_location_refs, CAST(sum(u) AS BIGINT) AS n_update_refs,
       min(last_generated) AS first_seen
FROM r
WHERE stop_id NOT IN (SELECT stop_id FROM stops)
GROUP BY stop_id
