-- uses: call_temperatures
SELECT stop_id, count(*) AS waits, count(*) FILTER (temperatur < 0) AS cold_waits,
       coalesce(sum(wait) FILTER (temperatur < 0), 0)::BIGINT AS cold_seconds,
       (max(wait) FILTER (temperatur < 0))::BIGINT AS longest_cold_seconds
FROM (
    SELECT *, second - lag(second) OVER (PARTITION BY stop_id ORDER BY second) AS wait
    FROM (SELECT DISTINCT stop_id, second, temperatur FROM call_temperatures)
)
WHERE wait IS NOT NULL
GROUP BY ALL
