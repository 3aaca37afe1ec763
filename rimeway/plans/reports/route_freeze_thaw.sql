-- uses: route_temperatures
SELECT routekey, now.kdate, count(*) FILTER (now.temperatur < 0) AS freezes,
       count(*) FILTER (now.temperatur >= 0) AS thaws, count(DISTINCT now.bkey) AS stops_affected
FROM route_temperatures now
JOIN stop_temperatures earlier
  ON earlier.bkey = now.bkey AND earlier.moment = now.moment - INTERVAL 1 HOUR
WHERE (now.temperatur < 0) <> (earlier.temperatur < 0)
GROUP BY ALL
