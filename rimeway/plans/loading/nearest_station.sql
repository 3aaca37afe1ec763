-- uses: planar_distances
SELECT bkey, sourceid, distance
FROM stop_dimension LEFT JOIN planar_distances USING (bkey)
QUALIFY row_number() OVER (PARTITION BY bkey ORDER BY distance, entry_no) = 1
