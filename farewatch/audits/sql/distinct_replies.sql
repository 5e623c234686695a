SELECT DISTINCT reply_id, search_id, received_at, http_status,
       coalesce(http_status = 200 AND ${functions/json_object body} IS NOT NULL, false) AS is_good
FROM api_replies
