WITH lows AS (SELECT * FROM (${operators/daily_lows}) WHERE origin <> destination)
SELECT o.origin, o.destination, o.travel_date, o.fetch_date, count(*)::INTEGER AS return_options,
       first(r.travel_date ORDER BY r.lowest_price, r.travel_date) AS return_date,
       o.lowest_price AS outbound_price, min(r.lowest_price) AS return_price,
       min(o.lowest_price::BIGINT + r.lowest_price) AS total_price
FROM lows o
JOIN lows r ON r.origin = o.destination AND r.destination = o.origin AND r.fetch_date = o.fetch_date
WHERE r.travel_date - o.travel_date BETWEEN 1 AND 28
GROUP BY ALL
