-- Landed trip entities of the eight feeds, as landed.
SELECT * FROM feed_trips WHERE feed_id IN ('1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR')
