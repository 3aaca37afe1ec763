-- uses: good_observations, listed_assignments
SELECT sourceid AS weatherskey, datek AS kdate,
       count(*) FILTER (NOT late) AS on_time_facts, count(*) FILTER (late) AS late_facts,
       min(value) AS min_temperatur, max(value) AS max_temperatur
FROM (
    SELECT *, fetched_at >= moment::DATE + INTERVAL 30 HOUR AS late
    FROM good_observations
    QUALIFY row_number() OVER (
        PARTITION BY sourceid, moment ORDER BY late, payload_id, entry_pos, obs_pos) = 1
)
JOIN listed_assignments USING (sourceid)
GROUP BY ALL
