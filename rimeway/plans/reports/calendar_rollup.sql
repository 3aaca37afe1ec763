-- uses: stop_temperatures
SELECT CASE grouping(year_actual, week_of_year, kdate)
           WHEN 0 THEN 'day' WHEN 1 THEN 'week' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year_actual, week_of_year, kdate, count(*) AS facts, count(DISTINCT bkey) AS stops,
       min(temperatur) AS min_temperatur, max(temperatur) AS max_temperatur,
       round(avg(temperatur), 9) AS mean_temperatur
FROM (SELECT *, isoyear(moment)::INT AS year_actual, week(moment)::INT AS week_of_year FROM stop_temperatures)
GROUP BY ROLLUP (year_actual, week_of_year, kdate) HAVING count(*) > 0
