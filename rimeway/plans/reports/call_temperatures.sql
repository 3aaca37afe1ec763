-- Each distinct call of the service day, with the latest temperature of its last three hours.
-- uses: stop_temperatures, accepted_stop_records
SELECT trip_id, stop_id, second, arg_max(temperatur, moment) AS temperatur
FROM (
    SELECT DISTINCT trip_id, stop_id, clock[1] * 3600 + clock[2] * 60 + clock[3] AS second,
           TIMESTAMP '2025-01-11' + to_hours(clock[1]) AS leaving
    FROM (SELECT *, try_cast(string_split(departure_time, ':') AS INT[]) AS clock FROM feed_stop_times)
    WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL
      AND regexp_full_match(departure_time, '\d\d?:[0-5]\d:[0-5]\d')
)
LEFT JOIN (SELECT stop_id, min(bkey) AS stop FROM accepted_stop_records GROUP BY ALL) USING (stop_id)
LEFT JOIN stop_temperatures ON bkey = stop AND moment BETWEEN leaving - INTERVAL 2 HOUR AND leaving
GROUP BY ALL
