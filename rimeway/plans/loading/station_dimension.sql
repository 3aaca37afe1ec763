-- uses: positioned_stations
SELECT id AS weatherskey, name, latitude, longitude FROM positioned_stations
