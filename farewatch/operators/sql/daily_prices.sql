SELECT origin, destination, departure_time, flight_number, fetch_date, min(price) AS price
FROM (${operators/priced_rows})
GROUP BY ALL
