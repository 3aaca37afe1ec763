-- uses: ground_distances
SELECT bkey, sourceid, distance_km
FROM ground_distances
WHERE distance_km <= 3 AND sourceid IN (SELECT station_id FROM station_allowlist)
