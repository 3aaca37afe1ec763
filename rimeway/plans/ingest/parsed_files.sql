-- Both kinds of download, with the body as JSON if it is valid.
SELECT *, coalesce(status_code = 200 AND json_type(document, '$.data') = 'ARRAY', false) AS good
FROM (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS document
    FROM (
        SELECT 'observations' AS endpoint, file_id, station_id AS subject, status_code, body
        FROM observation_files
        UNION ALL
        SELECT 'stations', file_id, county, status_code, body FROM catalog_files
    )
)
