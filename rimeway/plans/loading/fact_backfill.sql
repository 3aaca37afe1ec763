-- uses: hourly_readings, listed_assignments
SELECT bkey, datek AS kdate, timek AS ktime, sourceid AS weatherskey, value AS temperatur
FROM hourly_readings JOIN listed_assignments USING (sourceid)
