WITH flights AS (
    SELECT origin, destination, departure_time, flight_number,
           arg_max(price, fetch_date)::DOUBLE AS price
    FROM (${operators/daily_prices})
    GROUP BY ALL
)
SELECT origin, destination, isodow(departure_time)::INTEGER AS weekday, count(*) AS flights,
       median(price) FILTER (hour(departure_time) BETWEEN 0 AND 5) AS night_price,
       median(price) FILTER (hour(departure_time) BETWEEN 6 AND 11) AS morning_price,
       median(price) FILTER (hour(departure_time) BETWEEN 12 AND 17) AS afternoon_price,
       median(price) FILTER (hour(departure_time) BETWEEN 18 AND 23) AS evening_price
FROM flights
GROUP BY ALL
