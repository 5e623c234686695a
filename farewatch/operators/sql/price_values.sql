fetch_date, flight_number, origin, destination, price, departure_time, duration,
marketing_carrier, operating_carrier, layover, num_stops
