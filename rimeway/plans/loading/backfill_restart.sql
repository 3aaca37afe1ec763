-- uses: fact_backfill
SELECT kdate, count(*) AS facts, count(DISTINCT bkey) AS stops, count(*) AS distinct_keys,
       min(temperatur) AS min_temperatur, max(temperatur) AS max_temperatur
FROM fact_backfill GROUP BY kdate
