SELECT *, 100 * (price::DOUBLE - previous_price) / previous_price AS change_percent
FROM (
    SELECT origin, destination, departure_time, flight_number, fetch_date,
           lag(fetch_date) OVER series AS previous_date, lag(price) OVER series AS previous_price,
           price
    FROM (${operators/daily_prices})
    WINDOW series AS (
        PARTITION BY origin, destination, departure_time, flight_number ORDER BY fetch_date)
)
WHERE price <> previous_price
