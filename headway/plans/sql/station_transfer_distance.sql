-- Fewest routes boarded from the smallest station id to every reachable station.
WITH RECURSIVE rs AS (
  SELECT DISTINCT regexp_extract(trip_id, '_([^_.]+)[.]', 1) AS route_id, stop_id
  FROM stop_times WHERE regexp_matches(trip_id, '_([^_.]+)[.]')
),
g AS (
  SELECT DISTINCT rs.route_id, coalesce(s.parent_station, rs.stop_id) AS station_id
  FROM rs LEFT JOIN stops s ON s.stop_id = rs.stop_id
),
walk(station_id, boardings) AS (
  SELECT min(station_id), 0 FROM g
  UNION
  SELECT b.station_id, w.boardings + 1
  FROM walk w JOIN g a ON a.station_id = w.station_id JOIN g b ON b.route_id = a.route_id
  WHERE w.boardings < (SELECT count(DISTINCT route_id) FROM g)
)
SELECT station_id, CAST(min(boardings) AS INTEGER) AS boardings FROM walk GROUP BY station_id
