-- Distinct (route, stop) pairs, the route parsed from the schedule trip id.
SELECT DISTINCT regexp_extract(trip_id, '_([^_.]+)[.]', 1) AS route_id, stop_id
FROM stop_times
WHERE regexp_matches(trip_id, '_([^_.]+)[.]')
