-- uses: nearest_station, refreshed_stations
SELECT bkey, old.sourceid AS old_sourceid, old.distance AS old_distance, new_sourceid, new_distance
FROM (
    SELECT bkey, s.id AS new_sourceid,
           (p.latitude - s.latitude) * (p.latitude - s.latitude)
               + (p.longitude - s.longitude) * (p.longitude - s.longitude) AS new_distance
    FROM stop_dimension p
    JOIN refreshed_stations s ON p.latitude IS NOT NULL AND p.longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bkey ORDER BY new_distance, entry_no NULLS LAST, id) = 1
)
JOIN nearest_station old USING (bkey)
WHERE old.sourceid IS DISTINCT FROM new_sourceid
