-- Scheduled calls with the text after the first underscore of their trip id.
SELECT *, CASE WHEN strpos(trip_id, '_') > 0 THEN substr(trip_id, strpos(trip_id, '_') + 1) END AS id FROM stop_times
