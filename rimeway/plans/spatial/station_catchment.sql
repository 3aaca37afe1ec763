-- uses: nearest_station, route_stop_bridge
SELECT id AS weatherskey, id IN (SELECT station_id FROM station_allowlist) AS listed,
       count(DISTINCT bkey) AS stops, count(DISTINCT bkey) FILTER (routekey IS NOT NULL) AS served_stops,
       count(DISTINCT routekey) AS routes, count(DISTINCT routekey) FILTER (stations = 1) AS sole_routes,
       max(distance) AS max_distance
FROM positioned_stations
LEFT JOIN nearest_station ON sourceid = id
LEFT JOIN route_stop_bridge USING (bkey)
LEFT JOIN (
    SELECT routekey, count(DISTINCT sourceid) AS stations
    FROM route_stop_bridge JOIN nearest_station USING (bkey) GROUP BY ALL
) USING (routekey)
GROUP BY id
