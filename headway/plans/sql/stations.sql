-- Stops of location type 1.
SELECT stop_id, stop_name FROM stops WHERE location_type = 1
