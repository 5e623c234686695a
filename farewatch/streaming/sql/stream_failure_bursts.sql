WITH failures AS (
    SELECT *, received_at > lag(received_at) OVER (
        PARTITION BY http_status ORDER BY received_at) + INTERVAL 5 MINUTE AS starts_burst
    FROM (SELECT DISTINCT reply_id, search_id, received_at, http_status FROM api_replies)
    WHERE http_status IS DISTINCT FROM 200
),
numbered AS (
    SELECT *, count(*) FILTER (starts_burst) OVER (PARTITION BY http_status ORDER BY received_at) AS burst
    FROM failures
)
SELECT http_status, min(received_at) AS burst_start, max(received_at) AS burst_end,
       count(*) AS failures, count(DISTINCT search_id) AS searches
FROM numbered
GROUP BY http_status, burst
