-- uses: route_keys
SELECT *
FROM (
    SELECT DISTINCT routekey, route_long_name, route_short_name, route_type AS type
    FROM feed_routes JOIN route_keys USING (route_id)
)
QUALIFY count(*) OVER (PARTITION BY routekey) = 1
