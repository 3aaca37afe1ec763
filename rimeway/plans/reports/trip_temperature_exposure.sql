-- uses: call_temperatures
SELECT trip_id, count(*) AS calls, count(temperatur) AS matched_calls,
       count(*) FILTER (temperatur < 0) AS freezing_calls,
       min(temperatur) AS min_temperatur, max(temperatur) AS max_temperatur
FROM call_temperatures GROUP BY ALL
