-- Time riders must allow between two stations on one train: a rider at every full minute takes the train that arrives first.
WITH calls AS (
{actual_stop_times}
),
at_station AS (SELECT c.*, coalesce(s.parent_station, s.stop_id) AS station FROM calls c JOIN stops s ON s.stop_id = c.stop_id),
rides AS (
  SELECT DISTINCT a.station AS from_station, b.station AS to_station, a.departure, b.arrival
  FROM at_station a JOIN at_station b
    ON a.feed_id = b.feed_id AND a.trip_id = b.trip_id AND a.start_date IS NOT DISTINCT FROM b.start_date AND b.stop_order > a.stop_order
  WHERE a.station <> b.station AND b.arrival >= a.departure
),
riders AS (
  SELECT from_station, to_station,
         unnest(generate_series(date_trunc('minute', min(departure) + INTERVAL '59.999999' SECOND), max(departure), INTERVAL 1 MINUTE)) AS out_at
  FROM rides GROUP BY 1, 2
),
journeys AS (
  SELECT r.from_station, r.to_station, out_at, CAST(epoch(min(arrival)) - epoch(out_at) AS BIGINT) AS seconds
  FROM riders r JOIN rides t ON t.from_station = r.from_station AND t.to_station = r.to_station AND t.departure >= out_at
  GROUP BY 1, 2, 3
)
SELECT from_station, to_station, date_trunc('hour', out_at) AS hour, count(*) AS n_journeys,
       quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.95) AS allow_seconds
FROM journeys GROUP BY ALL
