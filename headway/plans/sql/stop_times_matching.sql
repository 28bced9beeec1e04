-- Scheduled calls whose trip id contains '_6' (literal, unanchored).
SELECT * FROM stop_times WHERE contains(trip_id, '_6')
