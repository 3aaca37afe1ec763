-- uses: good_file_observations, listed_assignments
SELECT bkey, datek AS kdate, timek AS ktime, sourceid AS weatherskey, value AS temperatur
FROM good_file_observations JOIN listed_assignments USING (sourceid)
WHERE datek = 20250113
QUALIFY row_number() OVER (PARTITION BY bkey, timek ORDER BY file_id, entry_pos, obs_pos) = 1
