SELECT id, fetch_date, origin, destination, departure_time::DATE AS travel_date, price,
       (row_number() OVER (search ORDER BY price NULLS LAST, departure_time, id))::INTEGER AS price_rank,
       price::BIGINT - min(price) OVER search AS above_cheapest
FROM price_history
WINDOW search AS (PARTITION BY fetch_date, origin, destination, departure_time::DATE)
