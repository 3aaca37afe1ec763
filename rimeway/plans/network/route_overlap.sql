-- uses: route_stop_bridge
WITH members AS (
    SELECT routekey, bkey, route_long_name, count(*) OVER (PARTITION BY routekey) AS stops
    FROM route_stop_bridge JOIN route_dimension USING (routekey)
)
SELECT a.routekey AS routekey_a, b.routekey AS routekey_b, count(*) AS shared_stops,
       a.stops + b.stops - count(*) AS all_stops,
       a.route_long_name IS NOT DISTINCT FROM b.route_long_name AS same_name
FROM members a JOIN members b ON a.bkey = b.bkey AND a.routekey < b.routekey
GROUP BY a.routekey, b.routekey, a.stops, b.stops, a.route_long_name, b.route_long_name
HAVING 2 * shared_stops >= all_stops
