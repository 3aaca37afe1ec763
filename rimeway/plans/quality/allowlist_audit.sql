-- uses: station_dimension, nearest_station, hourly_readings
SELECT station_id,
       CASE WHEN NOT known THEN if(alike IS NULL, 'unknown', 'misspelt')
            WHEN listed AND hours = 0 THEN 'silent'
            WHEN NOT listed AND hours > 0 AND stops > 0 THEN 'missing' END AS finding,
       if(known, station_id, alike) AS catalog_id, stops, hours
FROM (
    SELECT id AS station_id,
           id IN (SELECT station_id FROM station_allowlist) AS listed,
           id IN (SELECT weatherskey FROM station_dimension) AS known,
           (SELECT min(weatherskey) FROM station_dimension
            WHERE upper(trim(weatherskey, ' ')) = upper(trim(id, ' '))) AS alike,
           (SELECT count(*) FROM nearest_station WHERE sourceid = id) AS stops,
           (SELECT count(*) FROM hourly_readings WHERE sourceid = id) AS hours
    FROM (SELECT station_id AS id FROM station_allowlist UNION SELECT weatherskey FROM station_dimension)
)
WHERE finding IS NOT NULL
