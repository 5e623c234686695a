WITH daily AS (${operators/daily_prices})
SELECT origin, destination, departure_time, flight_number, today.fetch_date, today.price,
       bool_or(20 * later.price::BIGINT <= 19 * today.price::BIGINT) AS dropped
FROM daily today JOIN daily later USING (origin, destination, departure_time, flight_number)
WHERE later.fetch_date - today.fetch_date BETWEEN 1 AND 7
  AND (SELECT max(fetch_date) FROM daily) - today.fetch_date BETWEEN 7 AND 13
GROUP BY ALL
