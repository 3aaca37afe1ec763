-- uses: route_temperatures
SELECT routekey, arg_min(kdate, moment) AS start_kdate, arg_min(ktime, moment) AS start_ktime,
       count(*)::INT AS hours, min(lowest) AS min_temperatur, max(stops) AS peak_stops
FROM (
    SELECT *, moment - to_hours(row_number() OVER (PARTITION BY routekey ORDER BY moment)) AS spell
    FROM (
        SELECT routekey, moment, kdate, ktime, min(temperatur) AS lowest, count(*) AS stops
        FROM route_temperatures WHERE temperatur < 0 GROUP BY ALL
    )
)
GROUP BY routekey, spell
