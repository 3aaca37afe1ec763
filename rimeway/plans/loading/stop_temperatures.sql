-- The facts that have a temperature.
-- uses: hourly_values, listed_assignments
SELECT bkey, moment, datek AS kdate, timek AS ktime, value AS temperatur
FROM hourly_values JOIN listed_assignments USING (sourceid)
