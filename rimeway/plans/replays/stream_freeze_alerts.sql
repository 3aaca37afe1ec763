-- uses: hourly_values
SELECT cold.sourceid,
       arg_min(cold.datek, cold.moment) AS raised_datek, arg_min(cold.timek, cold.moment) AS raised_timek,
       thaw.datek AS cleared_datek, thaw.timek AS cleared_timek, min(cold.value) AS min_value
FROM hourly_values cold
ASOF LEFT JOIN (SELECT * FROM hourly_values WHERE value >= 1) thaw
  ON thaw.sourceid = cold.sourceid AND thaw.moment > cold.moment
WHERE cold.value < 0 AND cold.sourceid IN (SELECT station_id FROM station_allowlist)
GROUP BY cold.sourceid, thaw.datek, thaw.timek
