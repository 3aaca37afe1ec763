-- uses: route_temperatures
SELECT routekey,
       (row_number() OVER (
           PARTITION BY routekey ORDER BY freezing_hours DESC, min_temperatur, bkey))::INT AS place,
       bkey, buss_stopp_name, freezing_hours, min_temperatur
FROM (
    SELECT routekey, bkey, buss_stopp_name, count(*) FILTER (temperatur < 0) AS freezing_hours,
           min(temperatur) AS min_temperatur
    FROM route_temperatures GROUP BY ALL
)
WHERE freezing_hours > 0
QUALIFY place <= 3
