-- One row per stretch of a run's snapshots with the same position.
WITH p AS (
  SELECT feed_id, start_date, trip_id, last_generated AS seen, location_status, location
  FROM feed_trips WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR')
  QUALIFY row_number() OVER (PARTITION BY feed_id, start_date, trip_id, last_generated ORDER BY location_status DESC NULLS LAST, location DESC NULLS LAST) = 1
),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(location_status) OVER w IS NOT DISTINCT FROM location_status
                      AND lag(location) OVER w IS NOT DISTINCT FROM location THEN 0 ELSE 1 END AS starts
  FROM p WINDOW w AS (PARTITION BY feed_id, start_date, trip_id ORDER BY seen)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY feed_id, start_date, trip_id ORDER BY seen) AS number FROM marked),
stretches AS (
  SELECT feed_id, start_date, trip_id, number, min(seen) AS valid_from, any_value(location) AS location, any_value(location_status) AS location_status, count(*) AS n_snapshots
  FROM numbered GROUP BY feed_id, start_date, trip_id, number
)
SELECT feed_id, start_date, trip_id, valid_from, lead(valid_from) OVER (PARTITION BY feed_id, start_date, trip_id ORDER BY valid_from) AS valid_to,
       location, location_status, n_snapshots
FROM stretches
