-- uses: fact_backfill
SELECT unnest([1, 2, 3, 4]) AS attempt,
       unnest(['loaded', if(earlier > 0, 'refused', 'loaded'), 'loaded', 'loaded']) AS outcome,
       unnest([earlier, total, total, total]) AS facts_offered,
       unnest([0, earlier, after_second, total]) AS conflicts,
       unnest([earlier, after_second - earlier, total - after_second, 0]) AS facts_added,
       unnest([earlier, after_second, total, total]) AS facts_stored
FROM (
    SELECT count(*) FILTER (kdate = 20250111) AS earlier, count(*) AS total,
           if(earlier > 0, earlier, total) AS after_second
    FROM fact_backfill WHERE kdate IN (20250111, 20250112)
)
