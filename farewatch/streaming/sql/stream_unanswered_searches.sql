SELECT s.search_id, requested_at, count(reply_id) AS attempts,
       last(http_status ORDER BY received_at, reply_id) AS last_status
FROM fare_searches s
LEFT JOIN (${audits/distinct_replies}) r
  ON r.search_id = s.search_id
 AND received_at BETWEEN requested_at AND requested_at + INTERVAL 15 MINUTE
GROUP BY s.search_id, requested_at
HAVING count(*) FILTER (is_good) = 0
