-- First ten scheduled trips by trip id.
SELECT * FROM trips ORDER BY trip_id LIMIT 10
