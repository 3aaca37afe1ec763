-- uses: stop_temperatures
SELECT bkey, kdate, count(*)::INT AS hours, (count(*) FILTER (temperatur < 0))::INT AS freezing_hours,
       min(temperatur) AS min_temperatur, max(temperatur) AS max_temperatur,
       round(avg(temperatur), 9) AS mean_temperatur,
       first(ktime ORDER BY temperatur, ktime) AS coldest_hour
FROM stop_temperatures GROUP BY ALL
