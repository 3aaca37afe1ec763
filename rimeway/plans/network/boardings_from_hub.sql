-- uses: route_links
WITH RECURSIVE hub AS (
    SELECT bkey FROM route_stop_bridge GROUP BY bkey ORDER BY count(*) DESC, bkey LIMIT 1
), rides (routekey, boardings) AS (
    SELECT routekey, 1 FROM route_stop_bridge JOIN hub USING (bkey)
    UNION
    SELECT linked, boardings + 1 FROM rides JOIN route_links USING (routekey)
    WHERE boardings < (SELECT count(*) FROM route_dimension)
)
SELECT bkey, if(bkey = (SELECT bkey FROM hub), 0, min(boardings)) AS boardings
FROM route_stop_bridge LEFT JOIN rides USING (routekey)
GROUP BY bkey
