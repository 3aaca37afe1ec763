-- uses: build_warehouse, fact_backfill
SELECT phase, table_name,
       CASE WHEN table_name = 'fact_temperature' AND phase <> 'reset'
            THEN (SELECT count(*) FROM fact_backfill WHERE kdate = 20250112)
            ELSE row_count END AS row_count
FROM (SELECT unnest(['loaded', 'rebuilt', 'reset']) AS phase, * FROM build_warehouse)
