-- Each fact with a temperature, once for every route at its stop.
-- uses: stop_temperatures, route_stop_bridge
SELECT routekey, route_long_name, type, buss_stopp_name, f.*
FROM stop_temperatures f
JOIN stop_dimension USING (bkey)
JOIN route_stop_bridge USING (bkey)
JOIN route_dimension USING (routekey)
