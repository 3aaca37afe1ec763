-- Pairs of routes with a stop in common; every route is paired with itself too.
-- uses: route_stop_bridge
SELECT DISTINCT a.routekey, b.routekey AS linked
FROM route_stop_bridge a JOIN route_stop_bridge b USING (bkey)
