-- Newest predicted arrival against the scheduled arrival, per trip, stop and schedule trip.
WITH t AS (
  SELECT DISTINCT last_generated AS updated_at, trip_id, nyc_train_id, start_date, route_id,
         direction, location, location_status, headsign_text, departure_time, underway,
         train_assigned, last_position_update, current_stop_sequence_index, has_delay_alert,
         stop_time_updates
  FROM feed_trips
  WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR')
),
p AS (
  SELECT updated_at, trip_id, route_id, x.stop_id AS stop_id, x.arrival AS arrival
  FROM (SELECT updated_at, trip_id, route_id, unnest(stop_time_updates) AS x FROM t)
  WHERE x.arrival IS NOT NULL
),
n AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id, stop_id ORDER BY updated_at DESC, arrival DESC, route_id DESC) AS rn
  FROM p
),
c AS (
  SELECT tr.trip_id AS schedule_trip_id, CASE WHEN strpos(tr.trip_id, '_') > 0 THEN substr(tr.trip_id, strpos(tr.trip_id, '_') + 1) END AS trip_key, st.stop_id,
         max(TIMESTAMP '2026-01-05 00:00:00' + to_seconds(CASE WHEN regexp_matches(st.arrival_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$') THEN CAST(regexp_extract(st.arrival_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$', 1) AS INTEGER) * 3600 + CAST(regexp_extract(st.arrival_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$', 2) AS INTEGER) * 60 + CAST(regexp_extract(st.arrival_time, '^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$', 3) AS INTEGER) END)) AS scheduled_arrival
  FROM trips tr JOIN stop_times st ON st.trip_id = tr.trip_id
  WHERE strpos(tr.trip_id, '_') > 0
  GROUP BY ALL
)
SELECT n.trip_id, n.stop_id, c.schedule_trip_id, n.route_id, n.updated_at,
       n.arrival AS predicted_arrival, c.scheduled_arrival,
       CAST(epoch(n.arrival) - epoch(c.scheduled_arrival) AS BIGINT) AS lateness_seconds
FROM n JOIN c ON c.trip_key = n.trip_id AND c.stop_id = n.stop_id
WHERE n.rn = 1 AND c.scheduled_arrival IS NOT NULL
