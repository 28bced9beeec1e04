-- Every platform and entrance with its parent station's name, raw and cleaned.
SELECT c.stop_id, c.stop_name, c.parent_station, p.stop_name AS station_name,
       regexp_replace(regexp_replace(p.stop_name, '\s+', ' ', 'g'), '^ | $', '', 'g') AS station_name_clean
FROM stops c
LEFT JOIN stops p ON p.stop_id = c.parent_station
WHERE c.parent_station IS NOT NULL
