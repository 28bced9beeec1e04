-- Every snapshot once with its landings and distinct trips.
SELECT feed_id, last_generated, count(DISTINCT received_at) AS n_landings,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT trip_id) AS n_trips
FROM feed_trips
GROUP BY feed_id, last_generated
