-- uses: route_temperatures
SELECT rolled_up, type, time_period_abbrev, weekend_indr, count(*) AS facts,
       count(*) FILTER (temperatur < 0) AS freezing_facts, round(avg(temperatur), 9) AS mean_temperatur
FROM (
    SELECT grouping(type, time_period_abbrev, weekend_indr)::INT AS rolled_up,
           type, time_period_abbrev, weekend_indr, temperatur
    FROM (
        SELECT *, isodow(moment) >= 6 AS weekend_indr,
               ['Late Night', 'Early Morning', 'Morning', 'Afternoon', 'Evening', 'Night'][ktime // 4 + 1]
                   AS time_period_abbrev
        FROM route_temperatures
    )
    GROUP BY bkey, moment, temperatur, CUBE (type, time_period_abbrev, weekend_indr)
)
GROUP BY ALL
