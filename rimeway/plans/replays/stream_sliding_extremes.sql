-- uses: good_observations
SELECT sourceid, strftime(start, '%Y%m%d')::INT AS start_datek, hour(start)::INT AS start_timek,
       count(DISTINCT (payload_id, entry_pos, obs_pos)) AS observation_count,
       min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT *, moment - to_hours(timek % 3 + unnest([0, 3])) AS start
    FROM good_observations WHERE value IS NOT NULL
)
GROUP BY ALL
