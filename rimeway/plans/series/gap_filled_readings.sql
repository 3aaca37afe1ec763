-- uses: hourly_values
SELECT sourceid, strftime(moment, '%Y%m%d')::INT AS datek, hour(moment)::INT AS timek,
       CASE WHEN gap_hours = 0 THEN earlier
            WHEN gap_hours <= 6 THEN round(earlier + (later - earlier) * elapsed / (gap_hours + 1), 9)
       END AS value,
       CASE WHEN gap_hours = 0 THEN 'measured' WHEN gap_hours <= 6 THEN 'interpolated' ELSE 'missing'
       END AS origin,
       gap_hours
FROM (
    SELECT h.sourceid, h.moment, a.value AS earlier, b.value AS later,
           date_diff('hour', a.moment, h.moment) AS elapsed,
           greatest(date_diff('hour', a.moment, b.moment) - 1, 0)::INT AS gap_hours
    FROM (
        SELECT sourceid, unnest(generate_series(min(moment), max(moment), INTERVAL 1 HOUR)) AS moment
        FROM hourly_values GROUP BY sourceid
    ) h
    ASOF JOIN hourly_values a ON a.sourceid = h.sourceid AND a.moment <= h.moment
    ASOF JOIN hourly_values b ON b.sourceid = h.sourceid AND b.moment >= h.moment
)
