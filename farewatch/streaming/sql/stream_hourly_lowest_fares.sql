WITH answers AS (
    SELECT DISTINCT reply_id, search_id, received_at, ${functions/json_object body} AS document
    FROM api_replies
    WHERE http_status = 200 AND document IS NOT NULL
)
SELECT from_entity_id AS origin, to_entity_id AS destination,
       date_trunc('hour', received_at) AS hour_start, count(*) AS replies,
       sum(${functions/itinerary_count document})::BIGINT AS itineraries,
       min(list_min(list_transform(
           json_extract_string(document, '$.data.itineraries[*].price.formatted'),
           lambda text: nullif(${functions/price text}, 0)
       ))) AS lowest_price
FROM answers JOIN fare_searches USING (search_id)
WHERE from_entity_id IS NOT NULL AND to_entity_id IS NOT NULL
GROUP BY ALL
