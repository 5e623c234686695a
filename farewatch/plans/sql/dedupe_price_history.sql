SELECT min(id) AS id, ${operators/price_values}, count(*) AS copies FROM price_history GROUP BY ALL
