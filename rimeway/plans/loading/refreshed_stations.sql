-- The catalogue's stations with the downloaded ones merged in; new ones have no entry_no.
-- uses: positioned_stations, json_stations
SELECT coalesce(id, weatherskey) AS id, entry_no,
       coalesce(j.latitude, c.latitude) AS latitude,
       coalesce(j.longitude, c.longitude) AS longitude
FROM positioned_stations c FULL JOIN json_stations j ON id = weatherskey
