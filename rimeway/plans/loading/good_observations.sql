-- uses: flat_observations
SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value)
FROM flat_observations
WHERE moment IS NOT NULL AND element_id = 'air_temperature' AND quality_code = 0
