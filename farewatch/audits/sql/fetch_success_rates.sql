WITH outcomes AS (
    SELECT requested_at::DATE AS fetch_date, count(reply_id) AS replies,
           count(*) FILTER (http_status = 429) AS throttled,
           first(is_good ORDER BY received_at, reply_id) AS first_try,
           date_diff('microsecond', requested_at, min(received_at) FILTER (is_good)) / 1e6 AS seconds
    FROM fare_searches LEFT JOIN (${audits/distinct_replies}) USING (search_id)
    GROUP BY search_id, requested_at
)
SELECT fetch_date, count(*) AS searches, sum(o.replies)::BIGINT AS replies,
       sum(o.throttled)::BIGINT AS throttled, count(*) FILTER (o.replies = 0) AS silent,
       count(seconds) AS answered, count(*) FILTER (o.first_try) AS first_try,
       count(seconds) / count(*) AS success_rate, median(seconds) AS median_seconds
FROM outcomes o
GROUP BY fetch_date
