-- Share of distinct trip rows with a delay alert per route and hour.
WITH t AS (
  SELECT DISTINCT last_generated AS updated_at, trip_id, nyc_train_id, start_date, route_id,
         direction, location, location_status, headsign_text, departure_time, underway,
         train_assigned, last_position_update, current_stop_sequence_index, has_delay_alert,
         stop_time_updates
  FROM feed_trips
  WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR')
)
SELECT route_id, date_trunc('hour', updated_at) AS hour, count(*) AS n_rows,
       count(has_delay_alert) AS n_known,
       count(*) FILTER (WHERE has_delay_alert) AS n_alerts,
       CASE WHEN count(has_delay_alert) > 0
            THEN CAST(count(*) FILTER (WHERE has_delay_alert) AS DOUBLE) / count(has_delay_alert) END AS alert_rate
FROM t
GROUP BY route_id, date_trunc('hour', updated_at)
