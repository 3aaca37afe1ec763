-- Every located stop against every station.
-- uses: stop_dimension, positioned_stations
SELECT bkey, id AS sourceid, entry_no,
       (p.latitude - s.latitude) * (p.latitude - s.latitude)
           + (p.longitude - s.longitude) * (p.longitude - s.longitude) AS distance
FROM stop_dimension p
JOIN positioned_stations s ON p.latitude IS NOT NULL AND p.longitude IS NOT NULL
