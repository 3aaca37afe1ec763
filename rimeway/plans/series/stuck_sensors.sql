-- uses: hourly_values
SELECT sourceid, arg_min(datek, moment) AS start_datek, arg_min(timek, moment) AS start_timek,
       count(*)::INT AS hours, value
FROM (
    SELECT *, moment - to_hours(row_number() OVER (PARTITION BY sourceid, value ORDER BY moment)) AS run
    FROM hourly_values
)
GROUP BY sourceid, value, run HAVING count(*) >= 6
