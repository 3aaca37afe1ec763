-- uses: route_temperatures
SELECT *
FROM (
    SELECT routekey, kdate, ktime, round(max(temperatur) - min(temperatur), 6) AS spread,
           first(bkey ORDER BY temperatur DESC, bkey) AS warmest_bkey,
           first(bkey ORDER BY temperatur, bkey) AS coldest_bkey
    FROM route_temperatures GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY routekey, kdate ORDER BY spread DESC, ktime) = 1
