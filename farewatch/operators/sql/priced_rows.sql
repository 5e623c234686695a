SELECT *, departure_time::DATE AS travel_date FROM price_history WHERE price > 0
