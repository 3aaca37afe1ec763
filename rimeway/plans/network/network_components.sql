-- uses: route_links
WITH RECURSIVE reached (origin, routekey) AS (
    SELECT routekey, routekey FROM route_links
    UNION
    SELECT origin, linked FROM reached JOIN route_links USING (routekey)
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_stops
FROM (SELECT bkey, min(origin) AS component FROM route_stop_bridge JOIN reached USING (routekey) GROUP BY ALL)
