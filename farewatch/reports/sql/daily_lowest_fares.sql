SELECT origin, destination, travel_date, fetch_date, count(*) OVER search AS offers,
       price AS lowest_price, median(price::DOUBLE) OVER search AS median_price,
       max(price) OVER search AS highest_price, flight_number, departure_time, marketing_carrier,
       num_stops
FROM (${operators/distinct_offers})
WINDOW search AS (PARTITION BY origin, destination, travel_date, fetch_date)
QUALIFY row_number() OVER (search ORDER BY price, departure_time, id) = 1
