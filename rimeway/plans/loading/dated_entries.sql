-- Every entry with its station, and the hour it was measured in if the entry is usable.
SELECT *, strftime(moment, '%Y%m%d')::INT AS datek, hour(moment)::INT AS timek
FROM (
    SELECT *, CASE WHEN source_id IS NOT NULL THEN split_part(source_id, ':', 1) END AS sourceid,
           CASE WHEN source_id IS NOT NULL
                 AND regexp_matches(reference_time, '^20[0-7]\d-\d\d-\d\dT([01]\d|2[0-3])')
                THEN try_strptime(substr(reference_time, 1, 13), '%Y-%m-%dT%H') END AS moment
    FROM observation_entries
)
