SELECT r.payload_id, station_id, count(DISTINCT entry_pos) AS entries,
       CASE WHEN status_code <> 200 THEN 'failed' WHEN entries = 0 THEN 'empty' ELSE 'delivered'
       END AS outcome
FROM observation_requests r
LEFT JOIN observation_entries e
  ON e.payload_id = r.payload_id AND e.fetched_at BETWEEN r.fetched_at AND r.fetched_at + INTERVAL 1 HOUR
GROUP BY r.payload_id, station_id, status_code
