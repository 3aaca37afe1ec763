-- Every stop against every station, where both have valid coordinates.
-- uses: stop_dimension, positioned_stations
SELECT bkey, id AS sourceid, entry_no, 2 * 6371 * asin(sqrt(least(1,
           sin(radians(p.latitude - s.latitude) / 2) ^ 2
           + cos(radians(p.latitude)) * cos(radians(s.latitude))
               * sin(radians(p.longitude - s.longitude) / 2) ^ 2))) AS distance_km
FROM stop_dimension p
JOIN positioned_stations s
  ON abs(p.latitude) <= 90 AND abs(p.longitude) <= 180
 AND abs(s.latitude) <= 90 AND abs(s.longitude) <= 180
