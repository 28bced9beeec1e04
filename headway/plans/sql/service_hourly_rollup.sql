-- Trip rows and distinct trips per feed, route and hour, per feed, and in total.
WITH t AS (
  SELECT DISTINCT feed_id, last_generated, trip_id, nyc_train_id, start_date, route_id, direction, location, location_status, headsign_text, departure_time, underway, train_assigned, last_position_update, current_stop_sequence_index, has_delay_alert, stop_time_updates
  FROM feed_trips WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR')
)
SELECT feed_id, route_id, hour,
       CAST(CASE grouping(feed_id, route_id, hour) WHEN 0 THEN 0 WHEN 3 THEN 1 ELSE 2 END AS INTEGER) AS level,
       count(*) AS n_rows, count(DISTINCT trip_id) AS n_trips
FROM (SELECT *, date_trunc('hour', last_generated) AS hour FROM t)
GROUP BY GROUPING SETS ((feed_id, route_id, hour), (feed_id), ())
