-- Share of observed platform stops within a minute of the scheduled arrival, per route and hour.
WITH t AS (
  SELECT DISTINCT last_generated AS updated_at, trip_id, nyc_train_id, start_date, route_id,
         direction, location, location_status, headsign_text, departure_time, underway,
         train_assigned, last_position_update, current_stop_sequence_index, has_delay_alert,
         stop_time_updates
  FROM feed_trips
  WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR')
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
c AS (
  SELECT tr.trip_id AS schedule_trip_id, CASE WHEN strpos(tr.trip_id, '_') > 0 THEN substr(tr.trip_id, strpos(tr.trip_id, '_') + 1) END AS trip_key, st.stop_id,
         (CASE WHEN regexp_matches(st.arrival_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$') THEN CAST(regexp_extract(st.arrival_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$', 1) AS INTEGER) * 3600 + CAST(regexp_extract(st.arrival_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$', 2) AS INTEGER) * 60 + CAST(regexp_extract(st.arrival_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$', 3) AS INTEGER) END) AS arrival_seconds
  FROM trips tr JOIN stop_times st ON st.trip_id = tr.trip_id
  WHERE strpos(tr.trip_id, '_') > 0
),
j AS (
  SELECT route_id, scheduled_arrival, epoch(first_seen) - epoch(scheduled_arrival) AS dev
  FROM (SELECT vis.route_id, vis.first_seen, CAST(vis.run_date AS TIMESTAMP) + to_seconds(c.arrival_seconds) AS scheduled_arrival
        FROM vis JOIN c ON c.trip_key = vis.trip_id AND c.stop_id = vis.stop_id
        WHERE c.arrival_seconds IS NOT NULL)
)
SELECT route_id, date_trunc('hour', scheduled_arrival) AS hour, count(*) AS n_visits,
       count(*) FILTER (WHERE abs(dev) <= 60) AS n_on_time,
       CAST(count(*) FILTER (WHERE abs(dev) <= 60) AS DOUBLE) / count(*) AS on_time_share,
       avg(dev) AS avg_deviation_seconds
FROM j
GROUP BY route_id, date_trunc('hour', scheduled_arrival)
