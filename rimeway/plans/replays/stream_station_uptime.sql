-- uses: dated_entries
SELECT sourceid, arg_min(datek, moment) AS start_datek, arg_min(timek, moment) AS start_timek,
       arg_max(datek, moment) AS end_datek, arg_max(timek, moment) AS end_timek,
       count(*)::INT AS active_hours
FROM (
    SELECT *, count(*) FILTER (silence > 3) OVER (PARTITION BY sourceid ORDER BY moment) AS outages
    FROM (
        SELECT *, date_diff('hour', lag(moment) OVER (PARTITION BY sourceid ORDER BY moment), moment) AS silence
        FROM (SELECT DISTINCT sourceid, moment, datek, timek FROM dated_entries WHERE moment IS NOT NULL)
    )
)
GROUP BY sourceid, outages
