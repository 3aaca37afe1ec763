-- uses: hourly_readings
SELECT sourceid, timek, datek, value, unit
FROM hourly_readings
WHERE datek = 20250112 AND sourceid IN (SELECT station_id FROM station_allowlist)
