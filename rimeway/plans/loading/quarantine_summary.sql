-- uses: catalog_entries, stop_dimension, route_dimension
SELECT table_name, reason, count(*) AS rejected_rows
FROM (
    SELECT 'dim_station' AS table_name,
           if(id IS NULL, 'missing_id', 'missing_coordinates') AS reason
    FROM station_catalog ANTI JOIN catalog_entries USING (entry_no)
    UNION ALL
    SELECT 'dim_stop', 'missing_name' FROM feed_stops WHERE stop_name IS NULL
    UNION ALL
    SELECT 'dim_stop', 'bad_id'
    FROM feed_stops ANTI JOIN keyed_stop_records USING (stop_id) WHERE stop_name IS NOT NULL
    UNION ALL
    SELECT 'dim_stop', 'conflicting_key' FROM keyed_stop_records ANTI JOIN stop_dimension USING (bkey)
    UNION ALL
    SELECT 'dim_route', if(routekey IS NULL, 'bad_id', 'conflicting_key')
    FROM feed_routes LEFT JOIN route_keys USING (route_id) ANTI JOIN route_dimension USING (routekey)
    UNION ALL
    SELECT 'route_stop', if(r.routekey IS NULL, 'unknown_route', 'rejected_stop')
    FROM (
        SELECT DISTINCT route_id, s.stop_id, k.bkey
        FROM feed_stop_times JOIN feed_trips USING (trip_id) JOIN feed_stops s USING (stop_id)
        LEFT JOIN keyed_stop_records k ON k.stop_id = s.stop_id AND k.buss_stopp_name = s.stop_name
    ) served
    LEFT JOIN route_keys k USING (route_id)
    LEFT JOIN route_dimension r ON r.routekey = k.routekey
    LEFT JOIN stop_dimension s ON s.bkey = served.bkey
    WHERE r.routekey IS NULL OR s.bkey IS NULL
)
GROUP BY ALL
