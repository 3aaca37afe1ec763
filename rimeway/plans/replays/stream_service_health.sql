SELECT strftime(fetched_at, '%Y%m%d')::INT AS fetch_datek, hour(fetched_at)::INT AS fetch_timek,
       status_code, count(*) AS requests
FROM observation_requests
GROUP BY ALL
