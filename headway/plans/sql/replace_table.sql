-- The stops table as stored and read back.
SELECT * FROM stops
