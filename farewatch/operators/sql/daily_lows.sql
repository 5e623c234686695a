SELECT origin, destination, travel_date, fetch_date, min(price) AS lowest_price
FROM (${operators/priced_rows})
GROUP BY ALL
