SELECT object_key,
       CASE WHEN NOT ends_with(object_key, '.json') THEN 'not_json_name'
            WHEN fetch_date IS NULL THEN 'bad_folder'
            WHEN regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
            WHEN document IS NULL THEN 'malformed'
            WHEN json_type(document, '$.data.itineraries') IS DISTINCT FROM 'ARRAY' THEN 'no_result'
       END AS reason,
       fetch_date, strlen(body) AS body_bytes,
       CASE WHEN reason = 'no_result' AND json_type(document, '$.message') = 'VARCHAR'
            THEN document ->> '$.message' END AS message
FROM (${operators/landed_objects})
WHERE reason IS NOT NULL
