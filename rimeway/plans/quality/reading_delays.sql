-- uses: good_observations
SELECT datek, days_later, count(*) AS readings, count(DISTINCT sourceid) AS stations
FROM (
    SELECT sourceid, datek, (min(fetched_at)::DATE - moment::DATE)::INT AS days_later
    FROM good_observations
    WHERE sourceid IN (SELECT station_id FROM station_allowlist)
    GROUP BY sourceid, datek, moment
)
GROUP BY ALL
