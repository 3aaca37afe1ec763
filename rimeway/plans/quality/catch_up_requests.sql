-- uses: missed_station_days
SELECT sourceid AS station_id, min(day) AS start_date, max(day) + 1 AS end_date,
       sum(24 - hours)::BIGINT AS missing_hours
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY sourceid ORDER BY day))::INT AS run
    FROM (SELECT *, strptime(datek::TEXT, '%Y%m%d')::DATE AS day FROM missed_station_days)
)
GROUP BY sourceid, run
