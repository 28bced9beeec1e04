-- Next three predicted arrivals per stop after the newest feed time, from each route's newest snapshot.
WITH t AS (
  SELECT DISTINCT last_generated AS updated_at, trip_id, nyc_train_id, start_date, route_id,
         direction, location, location_status, headsign_text, departure_time, underway,
         train_assigned, last_position_update, current_stop_sequence_index, has_delay_alert,
         stop_time_updates
  FROM feed_trips
  WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR')
),
b AS (SELECT max(updated_at) AS as_of FROM t),
r AS (
  SELECT t.* FROM t, b
  WHERE t.updated_at > b.as_of - INTERVAL 10 MINUTE AND t.updated_at <= b.as_of
),
n AS (SELECT route_id, max(updated_at) AS newest FROM r GROUP BY route_id),
l AS (
  SELECT r.* FROM r JOIN n ON r.route_id IS NOT DISTINCT FROM n.route_id AND r.updated_at = n.newest
),
c AS (
  SELECT trip_id, route_id, direction, x.stop_id AS stop_id, x.arrival AS arrival
  FROM (SELECT trip_id, route_id, direction, unnest(stop_time_updates) AS x FROM l), b
  WHERE x.arrival > b.as_of
),
d AS (
  SELECT *, row_number() OVER (
    PARTITION BY stop_id, trip_id
    ORDER BY arrival, route_id NULLS FIRST, direction NULLS FIRST) AS rn
  FROM c
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY stop_id ORDER BY arrival, trip_id) AS rank
  FROM d WHERE rn = 1
)
SELECT k.stop_id, CAST(k.rank AS INTEGER) AS rank, k.trip_id, k.route_id, k.direction, k.arrival,
       s.stop_name
FROM k LEFT JOIN stops s ON s.stop_id = k.stop_id
WHERE k.rank <= 3
