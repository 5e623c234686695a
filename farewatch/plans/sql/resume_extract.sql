WITH wanted AS (
    SELECT object_key, count(*) AS searches, max(reply_id) FILTER (is_landed) AS answer,
           object_key IN (
               SELECT object_key FROM (${operators/landed_objects})
               WHERE json_type(document, '$.data.itineraries') = 'ARRAY'
           ) AS is_kept
    FROM (${plans/answered_searches})
    WHERE object_key IS NOT NULL
    GROUP BY object_key
)
SELECT object_key, searches,
       CASE WHEN is_kept THEN 'kept' WHEN answer IS NULL THEN 'failed' ELSE 'fetched' END AS outcome,
       CASE WHEN NOT is_kept THEN answer END AS reply_id
FROM wanted
