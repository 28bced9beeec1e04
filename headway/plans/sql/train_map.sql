-- Coordinates of every train at each full minute, moving evenly along its route's shape between calls.
WITH calls AS (
{actual_stop_times}
),
steps AS (
  SELECT *, lag(shape_pt_lat) OVER w AS lat0, lag(shape_pt_lon) OVER w AS lon0
  FROM shapes WINDOW w AS (PARTITION BY shape_id ORDER BY shape_pt_sequence)
),
points AS (
  SELECT shape_id, shape_pt_lat AS lat, shape_pt_lon AS lon, shape_pt_sequence AS seq,
         sum(coalesce(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(shape_pt_lat - lat0) / 2), 2)
           + cos(radians(lat0)) * cos(radians(shape_pt_lat)) * pow(sin(radians(shape_pt_lon - lon0) / 2), 2)))), 0))
           OVER (PARTITION BY shape_id ORDER BY shape_pt_sequence) AS along
  FROM steps
),
ran AS (
  SELECT c.*, s.shape_id FROM calls c JOIN (
    SELECT substr(trip_id, strpos(trip_id, '_') + 1) AS run_id, min(shape_id) AS shape_id
    FROM trips WHERE strpos(trip_id, '_') > 0 AND shape_id IS NOT NULL GROUP BY 1) s ON s.run_id = c.trip_id
),
places AS (
  SELECT r.shape_id, r.stop_id, p.along
  FROM (SELECT DISTINCT shape_id, stop_id FROM ran) r JOIN stops s ON s.stop_id = r.stop_id JOIN points p ON p.shape_id = r.shape_id
  QUALIFY row_number() OVER (PARTITION BY r.shape_id, r.stop_id ORDER BY
    round(asin(sqrt(least(1, pow(sin(radians(lat - stop_lat) / 2), 2)
      + cos(radians(lat)) * cos(radians(stop_lat)) * pow(sin(radians(lon - stop_lon) / 2), 2)))), 15), seq) = 1
),
legs AS (
  SELECT r.feed_id, r.start_date, r.trip_id, r.shape_id, p.along, coalesce(arrival, departure) AS arrives, coalesce(departure, arrival) AS leaves,
         lead(coalesce(arrival, departure)) OVER w AS next_at, lead(p.along) OVER w AS next_along, lead(s.stop_name) OVER w AS next_stop_name
  FROM ran r JOIN places p ON p.shape_id = r.shape_id AND p.stop_id = r.stop_id JOIN stops s ON s.stop_id = r.stop_id
  WINDOW w AS (PARTITION BY r.feed_id, r.start_date, r.trip_id ORDER BY r.stop_order)
),
minutes AS (
  SELECT *, unnest(generate_series(date_trunc('minute', arrives), coalesce(next_at, arrives), INTERVAL 1 MINUTE)) AS minute FROM legs
),
placed AS (
  SELECT *, CASE WHEN next_at IS NULL OR minute <= leaves THEN along
                 ELSE along + (next_along - along) * (epoch(minute) - epoch(leaves)) / (epoch(next_at) - epoch(leaves)) END AS here
  FROM minutes WHERE minute >= arrives AND (next_at IS NULL OR minute < next_at)
),
lines AS (SELECT *, lead(along) OVER w AS end_along, lead(lat) OVER w AS lat1, lead(lon) OVER w AS lon1 FROM points WINDOW w AS (PARTITION BY shape_id ORDER BY seq))
SELECT feed_id, start_date, trip_id, minute, p.shape_id,
       lat + coalesce((lat1 - lat) * (here - l.along) / (end_along - l.along), 0) AS lat,
       lon + coalesce((lon1 - lon) * (here - l.along) / (end_along - l.along), 0) AS lon, next_stop_name
FROM placed p JOIN lines l ON l.shape_id = p.shape_id AND here >= l.along AND (end_along IS NULL OR here < end_along)
