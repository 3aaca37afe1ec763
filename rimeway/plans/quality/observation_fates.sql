-- uses: flat_observations
SELECT sourceid, fate, count(*) AS observation_count
FROM (
    SELECT sourceid, coalesce(dropped, if(
        row_number() OVER (PARTITION BY sourceid, moment, dropped) = 1, 'loaded', 'hour_taken')) AS fate
    FROM (
        SELECT sourceid, moment, CASE
            WHEN moment IS NULL THEN 'unusable_entry'
            WHEN element_id IS DISTINCT FROM 'air_temperature' THEN 'other_element'
            WHEN quality_code IS NULL THEN 'no_quality_code'
            WHEN quality_code <> 0 THEN 'bad_quality'
            WHEN sourceid NOT IN (SELECT station_id FROM station_allowlist) THEN 'unlisted_station'
        END AS dropped
        FROM flat_observations
    )
)
GROUP BY ALL
