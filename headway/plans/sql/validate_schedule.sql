-- Rows of the schedule that break a rule, counted per rule, table and trip or stop.
WITH c AS (
  SELECT *, regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') AS a_ok,
         regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') AS d_ok
  FROM stop_times
),
t AS (
  SELECT *,
    CASE WHEN a_ok THEN CAST(split_part(arrival_time, ':', 1) AS INT) * 3600 + CAST(split_part(arrival_time, ':', 2) AS INT) * 60 + CAST(split_part(arrival_time, ':', 3) AS INT) END AS a,
    CASE WHEN d_ok THEN CAST(split_part(departure_time, ':', 1) AS INT) * 3600 + CAST(split_part(departure_time, ':', 2) AS INT) * 60 + CAST(split_part(departure_time, ':', 3) AS INT) END AS d
  FROM c
),
w AS (
  SELECT *, min(stop_sequence) OVER (PARTITION BY trip_id) AS lo, max(stop_sequence) OVER (PARTITION BY trip_id) AS hi,
    max(greatest(a, d)) OVER (PARTITION BY trip_id ORDER BY stop_sequence RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM t
),
bad AS (
  SELECT 'unknown_reference' AS rule, 'stop_times' AS table_name, trip_id AS id FROM stop_times
  WHERE trip_id NOT IN (SELECT trip_id FROM trips) OR stop_id NOT IN (SELECT stop_id FROM stops)
  UNION ALL SELECT 'unknown_reference', 'trips', trip_id FROM trips WHERE shape_id NOT IN (SELECT shape_id FROM shapes)
  UNION ALL SELECT 'unknown_reference', 'stops', stop_id FROM stops WHERE parent_station NOT IN (SELECT stop_id FROM stops)
  UNION ALL SELECT 'unknown_reference', 'transfers', from_stop_id FROM transfers
  WHERE from_stop_id NOT IN (SELECT stop_id FROM stops) OR to_stop_id NOT IN (SELECT stop_id FROM stops)
  UNION ALL SELECT 'unreadable_time', 'stop_times', trip_id FROM w WHERE NOT a_ok OR NOT d_ok
  UNION ALL SELECT 'missing_time', 'stop_times', trip_id FROM w
  WHERE stop_sequence IN (lo, hi) AND (arrival_time IS NULL OR departure_time IS NULL)
  UNION ALL SELECT 'time_reversed', 'stop_times', trip_id FROM w WHERE d < a OR least(a, d) < before
)
SELECT rule, table_name, id, count(*) AS n_rows FROM bad GROUP BY ALL
