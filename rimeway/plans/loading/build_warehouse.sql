-- uses: nearest_station, route_stop_bridge
SELECT 'dim_time' AS table_name, 25::BIGINT AS row_count
UNION ALL SELECT 'dim_date', DATE '2080-01-01' - DATE '2000-01-01'
UNION ALL SELECT 'dim_station', count(*) FROM positioned_stations
UNION ALL SELECT 'dim_stop', count(*) FROM stop_dimension
UNION ALL SELECT 'dim_route', count(*) FROM route_dimension
UNION ALL SELECT 'route_stop', count(*) FROM route_stop_bridge
UNION ALL SELECT 'stop_station', count(*) FROM nearest_station
UNION ALL SELECT 'fact_temperature', 0
