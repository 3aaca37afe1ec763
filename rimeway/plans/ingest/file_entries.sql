-- The elements of the data array of each good download.
-- uses: parsed_files
SELECT endpoint, file_id, subject, (generate_subscripts(entries, 1) - 1)::INT AS entry_pos,
       unnest(entries) AS entry
FROM (SELECT *, json_extract(document, '$.data[*]') AS entries FROM parsed_files WHERE good)
