-- uses: route_temperatures
SELECT routekey, kdate,
       round(avg(temperatur) FILTER (ktime BETWEEN 0 AND 3), 9) AS late_night,
       round(avg(temperatur) FILTER (ktime BETWEEN 4 AND 7), 9) AS early_morning,
       round(avg(temperatur) FILTER (ktime BETWEEN 8 AND 11), 9) AS morning,
       round(avg(temperatur) FILTER (ktime BETWEEN 12 AND 15), 9) AS afternoon,
       round(avg(temperatur) FILTER (ktime BETWEEN 16 AND 19), 9) AS evening,
       round(avg(temperatur) FILTER (ktime BETWEEN 20 AND 23), 9) AS night
FROM route_temperatures GROUP BY ALL
