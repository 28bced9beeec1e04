-- Alerts per snapshot and service, over the last and after the next fifteen minutes.
WITH t AS (
  SELECT coalesce(route_id, chr(1)) AS service, last_generated AS updated_at, trip_id, bool_or(coalesce(has_delay_alert, false)) AS alert
  FROM feed_trips WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR') GROUP BY ALL
),
s AS (
  SELECT service, updated_at, count(*) AS n_trips, count(*) FILTER (alert) / count(*) AS alert_share,
         lag(updated_at) OVER (PARTITION BY service ORDER BY updated_at) AS before
  FROM t GROUP BY service, updated_at
)
SELECT s.updated_at, nullif(s.service, chr(1)) AS service, s.n_trips,
       CASE WHEN before IS NOT NULL THEN (SELECT count(*) FROM t WHERE t.service = s.service AND t.updated_at = s.updated_at
         AND NOT EXISTS (SELECT 1 FROM t p WHERE p.service = s.service AND p.updated_at = s.before AND p.trip_id = t.trip_id)) END AS new_trips,
       s.alert_share,
       (SELECT avg(r.alert_share) FROM s r WHERE r.service = s.service AND r.updated_at > s.updated_at - INTERVAL 15 MINUTE AND r.updated_at <= s.updated_at) AS recent_alert_share,
       n.alert_share AS next_alert_share
FROM s ASOF LEFT JOIN (SELECT service, updated_at - INTERVAL 15 MINUTE AS reached, alert_share FROM s) n ON n.service = s.service AND s.updated_at <= n.reached
