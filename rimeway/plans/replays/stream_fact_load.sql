-- uses: fact_backfill
SELECT weatherskey, kdate, count(*) AS facts, count(DISTINCT bkey) AS stops,
       count(DISTINCT ktime)::INT AS hours,
       min(temperatur) AS min_temperatur, max(temperatur) AS max_temperatur
FROM fact_backfill GROUP BY ALL
