-- uses: fact_backfill, good_file_observations
SELECT bkey, kdate, ktime, weatherskey, temperatur AS old_temperatur, new_temperatur,
       if(stored.bkey IS NULL, 'inserted', 'updated') AS action
FROM (
    SELECT bkey, datek AS kdate, timek AS ktime, sourceid AS weatherskey, value AS new_temperatur
    FROM good_file_observations JOIN listed_assignments USING (sourceid)
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bkey, datek, timek ORDER BY file_id DESC, entry_pos, obs_pos) = 1
)
LEFT JOIN fact_backfill stored USING (bkey, kdate, ktime, weatherskey)
WHERE temperatur IS DISTINCT FROM new_temperatur
