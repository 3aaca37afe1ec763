SELECT table_name, column_name, count(present) AS rows_checked,
       count(present) FILTER (content IS NULL) AS null_rows,
       count(*) FILTER (CASE
           WHEN column_name = 'geometry'
               THEN len(regexp_extract_all(content, '-?[0-9]+\.[0-9]+')) < 2
           WHEN column_name IN ('stop_id', 'route_id')
               THEN NOT regexp_full_match(regexp_extract(content, '[\p{L}\p{N}_]+$'), '[0-9]{1,18}')
       END) AS unconvertible_rows
FROM (
    VALUES ('station_catalog', 'id'), ('station_catalog', 'geometry'), ('feed_stops', 'stop_id'),
           ('feed_stops', 'stop_name'), ('feed_routes', 'route_id'), ('feed_trips', 'trip_id'),
           ('feed_trips', 'route_id'), ('feed_stop_times', 'trip_id'), ('feed_stop_times', 'stop_id')
) required (table_name, column_name)
LEFT JOIN (
    SELECT 'station_catalog' AS table_name, 'id' AS column_name, id AS content, true AS present
    FROM station_catalog
    UNION ALL SELECT 'station_catalog', 'geometry', geometry, true FROM station_catalog
    UNION ALL SELECT 'feed_stops', 'stop_id', stop_id, true FROM feed_stops
    UNION ALL SELECT 'feed_stops', 'stop_name', stop_name, true FROM feed_stops
    UNION ALL SELECT 'feed_routes', 'route_id', route_id, true FROM feed_routes
    UNION ALL SELECT 'feed_trips', 'trip_id', trip_id, true FROM feed_trips
    UNION ALL SELECT 'feed_trips', 'route_id', route_id, true FROM feed_trips
    UNION ALL SELECT 'feed_stop_times', 'trip_id', trip_id, true FROM feed_stop_times
    UNION ALL SELECT 'feed_stop_times', 'stop_id', stop_id, true FROM feed_stop_times
) USING (table_name, column_name)
GROUP BY ALL
