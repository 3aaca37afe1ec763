-- uses: json_observations
SELECT subject AS station_id, count(*) AS files, count(*) FILTER (NOT good) AS failed_files,
       coalesce(sum(observations), 0)::BIGINT AS observation_count,
       max(file_id) FILTER (good) AS last_good_file_id
FROM parsed_files
LEFT JOIN (SELECT file_id, count(*) AS observations FROM json_observations GROUP BY ALL) USING (file_id)
WHERE endpoint = 'observations'
GROUP BY ALL
