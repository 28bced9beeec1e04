-- Wait from each observed stop to the next departure of every other route at the station.
WITH visits AS (
  SELECT coalesce(min(s.parent_station), f.location) AS station_id, f.route_id, min(last_generated) AS arrives, max(last_generated) AS departs
  FROM feed_trips f LEFT JOIN stops s ON s.stop_id = f.location
  WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR') AND location_status = 'STOPPED_AT' AND location IS NOT NULL AND route_id IS NOT NULL
  GROUP BY f.route_id, f.start_date, f.trip_id, f.location
),
waits AS (
  SELECT v.station_id, v.route_id AS from_route, r.to_route, epoch(d.departs) - epoch(v.arrives) AS seconds
  FROM visits v JOIN (SELECT DISTINCT station_id, route_id AS to_route FROM visits) r ON r.station_id = v.station_id AND r.to_route <> v.route_id
  ASOF JOIN visits d ON d.station_id = v.station_id AND d.route_id = r.to_route AND v.arrives < d.departs
)
SELECT station_id, from_route, to_route, count(*) AS n_transfers, CAST(min(seconds) AS BIGINT) AS min_seconds, CAST(median(seconds) AS DOUBLE) AS median_seconds
FROM waits GROUP BY ALL
