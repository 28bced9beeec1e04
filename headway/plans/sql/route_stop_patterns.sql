-- Distinct ordered stop lists per route and direction, with trip counts.
WITH p AS (SELECT trip_id, list(stop_id ORDER BY stop_sequence) AS pattern FROM stop_times GROUP BY trip_id)
SELECT tr.route_id, tr.direction_id, p.pattern, count(*) AS n_trips, CAST(len(p.pattern) AS INTEGER) AS n_stops
FROM trips tr JOIN p ON p.trip_id = tr.trip_id
GROUP BY tr.route_id, tr.direction_id, p.pattern
