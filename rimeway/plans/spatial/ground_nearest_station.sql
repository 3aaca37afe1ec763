-- uses: ground_distances, nearest_station
SELECT bkey, ground.sourceid, distance_km, ground.sourceid IS DISTINCT FROM planar.sourceid AS differs
FROM stop_dimension
JOIN nearest_station planar USING (bkey)
LEFT JOIN ground_distances ground USING (bkey)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
QUALIFY row_number() OVER (PARTITION BY bkey ORDER BY distance_km, entry_no) = 1
