-- Every shape point with each station at exactly its coordinates.
SELECT sh.shape_id, sh.shape_pt_lat, sh.shape_pt_lon, sh.shape_pt_sequence, s.stop_id, s.stop_name
FROM shapes sh
LEFT JOIN (SELECT * FROM stops WHERE location_type = 1) s
  ON sh.shape_pt_lat IS NOT DISTINCT FROM s.stop_lat AND sh.shape_pt_lon IS NOT DISTINCT FROM s.stop_lon
