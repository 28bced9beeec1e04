-- Error of arrival predictions against the first stopped sighting, per route and five-minute horizon.
WITH t AS (
  SELECT DISTINCT last_generated AS updated_at, trip_id, nyc_train_id, start_date, route_id,
         direction, location, location_status, headsign_text, departure_time, underway,
         train_assigned, last_position_update, current_stop_sequence_index, has_delay_alert,
         stop_time_updates
  FROM feed_trips
  WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR')
),
p AS (
  SELECT updated_at, trip_id, run_date, route_id, x.stop_id AS stop_id, x.arrival AS arrival
  FROM (SELECT updated_at, trip_id, coalesce(start_date, CAST(updated_at AS DATE)) AS run_date, route_id, unnest(stop_time_updates) AS x FROM t)
  WHERE x.arrival IS NOT NULL
),
v AS (
  SELECT trip_id, coalesce(start_date, CAST(updated_at AS DATE)) AS run_date, location AS stop_id, updated_at, min(route_id) AS r
  FROM t
  WHERE location_status = 'STOPPED_AT' AND location IS NOT NULL
  GROUP BY trip_id, run_date, location, updated_at
),
vis AS (
  SELECT trip_id, run_date, stop_id, max(CASE WHEN rn = 1 THEN r END) AS route_id,
         min(updated_at) AS first_seen, max(updated_at) AS last_seen, count(*) AS n_snapshots
  FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, run_date, stop_id ORDER BY updated_at) AS rn FROM v)
  GROUP BY trip_id, run_date, stop_id
),
s AS (SELECT trip_id, run_date, stop_id, updated_at, max(arrival) AS predicted FROM p GROUP BY trip_id, run_date, stop_id, updated_at),
j AS (
  SELECT vis.route_id,
         epoch(vis.first_seen) - epoch(s.updated_at) AS horizon,
         epoch(s.predicted) - epoch(vis.first_seen) AS err
  FROM s JOIN vis ON vis.trip_id = s.trip_id AND vis.run_date = s.run_date AND vis.stop_id = s.stop_id
  WHERE s.updated_at < vis.first_seen
)
SELECT route_id, CAST(floor(horizon / 300) * 5 AS INTEGER) AS horizon_minutes, count(*) AS n,
       avg(err) AS mean_error_seconds, avg(abs(err)) AS mean_abs_error_seconds
FROM j
GROUP BY ALL
