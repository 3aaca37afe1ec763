-- uses: keyed_stop_records, route_keys
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT full_id) AS source_ids
FROM (
    SELECT 'dim_station' AS table_name, id AS key_value, id AS full_id
    FROM station_catalog WHERE id IS NOT NULL
    UNION ALL SELECT 'dim_stop', bkey, stop_id FROM keyed_stop_records
    UNION ALL SELECT 'dim_route', routekey::VARCHAR, route_id FROM feed_routes JOIN route_keys USING (route_id)
)
GROUP BY ALL HAVING count(*) > 1
