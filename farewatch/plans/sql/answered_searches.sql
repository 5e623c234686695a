SELECT s.*, r.reply_id, r.body,
       r.reply_id IS NOT NULL AND row_number() OVER (
           PARTITION BY object_key, r.reply_id IS NULL ORDER BY requested_at DESC, s.search_id DESC
       ) = 1 AS is_landed
FROM (FROM fare_searches JOIN (${operators/landing_keys}) USING (search_id)) s
LEFT JOIN (
    SELECT * FROM api_replies
    WHERE http_status = 200 AND ${functions/json_object body} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY received_at, reply_id) = 1
) r ON r.search_id = s.search_id AND s.object_key IS NOT NULL
