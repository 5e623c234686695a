SELECT origin, destination, departure_time, flight_number, max(fetch_date) AS fetch_date,
       arg_max(price, fetch_date) AS price,
       list(fetch_date ORDER BY fetch_date DESC)[2] AS previous_date,
       list(price ORDER BY fetch_date DESC)[2] AS previous_price, min(price) AS lowest_ever
FROM (${operators/daily_prices})
GROUP BY origin, destination, departure_time, flight_number
