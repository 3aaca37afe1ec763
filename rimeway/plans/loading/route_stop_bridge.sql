-- uses: route_dimension, accepted_stop_records
SELECT DISTINCT routekey, bkey
FROM feed_stop_times
JOIN feed_trips USING (trip_id)
JOIN accepted_stop_records USING (stop_id)
JOIN route_keys USING (route_id)
JOIN route_dimension USING (routekey)
