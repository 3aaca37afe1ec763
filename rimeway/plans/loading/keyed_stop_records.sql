-- Stop records that have a key, repeats included.
SELECT stop_id, stop_name || short_id AS bkey, try_cast(short_id AS BIGINT) AS buss_stopp_id,
       stop_name AS buss_stopp_name,
       CASE WHEN isfinite(stop_lat) THEN stop_lat END AS latitude,
       CASE WHEN isfinite(stop_lon) THEN stop_lon END AS longitude
FROM (SELECT *, regexp_extract(stop_id, '[\p{L}\p{N}_]+$') AS short_id FROM feed_stops)
WHERE stop_name IS NOT NULL AND regexp_full_match(short_id, '[0-9]{1,18}')
