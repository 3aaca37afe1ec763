-- uses: keyed_stop_records
SELECT *
FROM (SELECT DISTINCT * EXCLUDE (stop_id) FROM keyed_stop_records)
QUALIFY count(*) OVER (PARTITION BY bkey) = 1
