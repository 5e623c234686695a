SELECT folder, fetch_date, count(*) AS objects,
       count(*) FILTER (ends_with(object_key, '.json')) AS json_objects,
       sum(strlen(body))::BIGINT AS total_bytes,
       count(*) FILTER (modified_at::DATE > fetch_date) AS late_objects,
       max(modified_at) AS last_modified
FROM (${operators/landed_objects})
WHERE folder IS NOT NULL
GROUP BY ALL
