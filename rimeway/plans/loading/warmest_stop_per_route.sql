-- uses: route_temperatures
SELECT highs.route_long_name, max(buss_stopp_name) AS buss_stopp_name, highs.temperatur
FROM (
    SELECT route_long_name, max(temperatur) AS temperatur
    FROM route_temperatures WHERE kdate = 20250112 GROUP BY ALL
) highs
JOIN route_temperatures ever
  ON ever.route_long_name IS NOT DISTINCT FROM highs.route_long_name
 AND ever.temperatur = highs.temperatur
GROUP BY ALL
