-- uses: parsed_files
SELECT endpoint, file_id, subject, status_code,
       if(json_type(document, '$.error') = 'OBJECT', 'service_error', 'unreadable') AS problem,
       document ->> '$.error.message' AS message, document ->> '$.error.reason' AS reason
FROM parsed_files WHERE NOT good
