-- Every five-minute window from the calendar start to the newest stored row, with row counts.
WITH t AS (
  SELECT DISTINCT last_generated AS updated_at, trip_id, nyc_train_id, start_date, route_id,
         direction, location, location_status, headsign_text, departure_time, underway,
         train_assigned, last_position_update, current_stop_sequence_index, has_delay_alert,
         stop_time_updates
  FROM feed_trips
  WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR')
),
b AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, max(updated_at), TIMESTAMP '2026-01-01 00:00:00') + INTERVAL 5 MINUTE AS e FROM t
),
cal AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-01-01 00:00:00', e - INTERVAL 5 MINUTE, INTERVAL 5 MINUTE)) AS window_start
  FROM b
),
c AS (
  SELECT CASE WHEN updated_at >= TIMESTAMP '2026-01-01 00:00:00' THEN time_bucket(INTERVAL 5 MINUTE, updated_at, TIMESTAMP '2026-01-01 00:00:00') END AS ws, count(*) AS n FROM t GROUP BY ALL
)
SELECT strftime(cal.window_start, '%Y-%m-%d-%H:%M') AS partition_key, cal.window_start,
       coalesce(c.n, 0) AS n_rows
FROM cal LEFT JOIN c ON c.ws = cal.window_start
