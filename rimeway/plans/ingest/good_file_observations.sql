-- uses: json_observations
SELECT file_id, entry_pos, obs_pos, split_part(source_id, ':', 1) AS sourceid,
       strftime(moment, '%Y%m%d')::INT AS datek, hour(moment)::INT AS timek,
       CASE WHEN isfinite(value) THEN value END AS value
FROM (SELECT *, try_strptime(substr(reference_time, 1, 13), '%Y-%m-%dT%H') AS moment FROM json_observations)
WHERE source_id IS NOT NULL AND moment IS NOT NULL
  AND regexp_matches(reference_time, '^20[0-7]\d-\d\d-\d\dT([01]\d|2[0-3])')
  AND element_id = 'air_temperature' AND quality_code = 0
