-- The stops that can get facts.
-- uses: nearest_station
SELECT bkey, sourceid
FROM nearest_station WHERE sourceid IN (SELECT station_id FROM station_allowlist)
