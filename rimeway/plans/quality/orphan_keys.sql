-- uses: accepted_stop_records, route_dimension, hourly_readings, positioned_stations
SELECT check_name, missing_key, count(*) AS child_rows
FROM (
    SELECT 'call_trip' AS check_name, trip_id AS missing_key
    FROM feed_stop_times ANTI JOIN feed_trips USING (trip_id)
    UNION ALL
    SELECT 'call_stop', stop_id FROM feed_stop_times ANTI JOIN accepted_stop_records USING (stop_id)
    UNION ALL
    SELECT 'trip_route', route_id
    FROM feed_trips LEFT JOIN route_keys USING (route_id) ANTI JOIN route_dimension USING (routekey)
    UNION ALL
    SELECT 'reading_station', sourceid FROM hourly_readings ANTI JOIN positioned_stations ON id = sourceid
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
