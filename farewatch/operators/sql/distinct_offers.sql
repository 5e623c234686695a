SELECT min(id) AS id, ${operators/price_values}, travel_date
FROM (${operators/priced_rows})
GROUP BY ALL
