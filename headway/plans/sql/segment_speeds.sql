-- Speed between successive stops of each run along the shape of its route.
WITH f AS (
  SELECT * FROM feed_trips WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR')
),
newest AS (SELECT feed_id, max(last_generated) AS newest FROM f GROUP BY feed_id),
u AS (
  SELECT feed_id, start_date, trip_id, last_generated, x.stop_id AS stop_id, x.arrival AS arrival, x.departure AS departure
  FROM (SELECT *, unnest(stop_time_updates) AS x FROM f)
),
arrivals AS (
  SELECT feed_id, start_date, trip_id, stop_id, arrival FROM u WHERE arrival IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feed_id, start_date, trip_id, stop_id ORDER BY last_generated DESC, arrival DESC) = 1
),
departures AS (
  SELECT feed_id, start_date, trip_id, stop_id, departure FROM u WHERE departure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feed_id, start_date, trip_id, stop_id ORDER BY last_generated DESC, departure DESC) = 1
),
listed AS (SELECT DISTINCT feed_id, start_date, trip_id, stop_id FROM u WHERE stop_id IN (SELECT stop_id FROM stops)),
held AS (
  SELECT p.*, a.arrival, d.departure
  FROM listed p
  LEFT JOIN arrivals a ON a.feed_id = p.feed_id AND a.trip_id = p.trip_id AND a.stop_id = p.stop_id AND a.start_date IS NOT DISTINCT FROM p.start_date
  LEFT JOIN departures d ON d.feed_id = p.feed_id AND d.trip_id = p.trip_id AND d.stop_id = p.stop_id AND d.start_date IS NOT DISTINCT FROM p.start_date
  WHERE coalesce(a.arrival, d.departure) IS NOT NULL
),
calls AS (
  SELECT feed_id, start_date, trip_id, stop_id,
         CAST(row_number() OVER (PARTITION BY feed_id, start_date, trip_id ORDER BY coalesce(arrival, departure), stop_id) AS INTEGER) AS stop_order,
         arrival, departure
  FROM held h
  WHERE EXISTS (SELECT 1 FROM f WHERE f.feed_id = h.feed_id AND f.trip_id = h.trip_id AND f.start_date IS NOT DISTINCT FROM h.start_date AND f.underway)
    AND NOT EXISTS (
      SELECT 1 FROM f JOIN newest n ON n.feed_id = f.feed_id AND n.newest = f.last_generated
      WHERE f.feed_id = h.feed_id AND f.trip_id = h.trip_id AND f.start_date IS NOT DISTINCT FROM h.start_date
        AND (f.stop_time_updates IS NULL OR len(f.stop_time_updates) = 0 OR list_contains([x.stop_id for x in f.stop_time_updates], h.stop_id)))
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
pairs AS (
  SELECT shape_id, lag(stop_id) OVER w AS from_stop, stop_id AS to_stop, epoch(arrival) - epoch(lag(departure) OVER w) AS seconds
  FROM ran WINDOW w AS (PARTITION BY feed_id, start_date, trip_id ORDER BY stop_order)
)
SELECT p.shape_id, from_stop, to_stop, count(*) AS n_runs, max(abs(b.along - a.along)) AS length_m,
       median(abs(b.along - a.along) / seconds * 3.6) AS median_kmh
FROM pairs p
JOIN places a ON a.shape_id = p.shape_id AND a.stop_id = from_stop
JOIN places b ON b.shape_id = p.shape_id AND b.stop_id = to_stop
WHERE seconds > 0
GROUP BY ALL
