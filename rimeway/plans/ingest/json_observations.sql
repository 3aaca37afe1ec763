-- uses: file_entries
SELECT file_id, entry_pos, obs_pos, source_id, reference_time,
       element ->> 'elementId' AS element_id, (element ->> 'value')::DOUBLE AS value,
       element ->> 'unit' AS unit, (element ->> 'qualityCode')::DOUBLE AS quality_code
FROM (
    SELECT file_id, entry_pos,
           entry ->> 'sourceId' AS source_id, entry ->> 'referenceTime' AS reference_time,
           (generate_subscripts(json_extract(entry, '$.observations[*]'), 1) - 1)::INT AS obs_pos,
           unnest(json_extract(entry, '$.observations[*]')) AS element
    FROM file_entries WHERE endpoint = 'observations'
)
