-- The key of every route id, in routes or trips, that has one.
SELECT route_id, try_cast(short_id AS BIGINT) AS routekey
FROM (
    SELECT route_id, regexp_extract(route_id, '[\p{L}\p{N}_]+$') AS short_id
    FROM (SELECT route_id FROM feed_routes UNION SELECT route_id FROM feed_trips)
)
WHERE regexp_full_match(short_id, '[0-9]{1,18}')
