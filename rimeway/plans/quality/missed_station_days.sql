-- uses: hourly_values
SELECT d.sourceid, strftime(day, '%Y%m%d')::INT AS datek, hours,
       count(payload_id) AS requests, count(*) FILTER (status_code <> 200) AS failed_requests,
       first(status_code ORDER BY payload_id DESC) AS last_status,
       first(r.error.message ORDER BY payload_id DESC) AS last_message,
       first(r.error.reason ORDER BY payload_id DESC) AS last_reason
FROM (
    SELECT station_id AS sourceid, day, count(value)::INT AS hours
    FROM (
        SELECT DISTINCT station_id,
               unnest(generate_series(DATE '2024-12-23', DATE '2025-01-12', INTERVAL 1 DAY))::DATE AS day
        FROM station_allowlist
    )
    LEFT JOIN hourly_values v ON v.sourceid = station_id AND moment::DATE = day
    GROUP BY ALL
) d
LEFT JOIN observation_requests r ON r.station_id = d.sourceid AND start_date <= day AND day < end_date
WHERE hours < 24
GROUP BY ALL
