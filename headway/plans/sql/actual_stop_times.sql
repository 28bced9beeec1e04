-- When each run reached and left each stop, from the newest snapshots that say so.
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
)
SELECT * FROM calls
