-- One row per stop prediction of every landed trip entity, with its 0-based position.
SELECT f.last_generated AS updated_at, f.trip_id, u.stop_id, u.arrival, u.departure,
       CAST(u.pos AS INTEGER) AS pos
FROM feed_trips f,
     LATERAL (
       SELECT x.stop_id, x.arrival, x.departure, i - 1 AS pos
       FROM (SELECT unnest(f.stop_time_updates) AS x,
                    generate_subscripts(f.stop_time_updates, 1) AS i)
     ) u
