-- Service, direction and stops left per landed trip entity.
SELECT last_generated AS updated_at, trip_id, route_id AS service, direction,
       CAST(coalesce(len(stop_time_updates), 0) AS INTEGER) AS stops_left
FROM feed_trips
