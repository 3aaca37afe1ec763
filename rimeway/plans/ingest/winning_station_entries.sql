-- Each station's first usable entry in the newest list that has one.
-- uses: file_entries
SELECT entry ->> 'id' AS weatherskey, entry ->> 'name' AS name,
       (entry ->> '$.geometry.coordinates[1]')::DOUBLE AS latitude,
       (entry ->> '$.geometry.coordinates[0]')::DOUBLE AS longitude,
       subject AS county, file_id, entry_pos
FROM file_entries
WHERE endpoint = 'stations' AND weatherskey IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
QUALIFY row_number() OVER (PARTITION BY weatherskey ORDER BY file_id DESC, entry_pos) = 1
