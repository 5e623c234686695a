SELECT id, CASE WHEN departure_time < DATE '2024-03-01' THEN 'archive' ELSE 'live' END AS stored_in,
       CASE WHEN departure_time < DATE '2024-02-01' THEN DATE '2024-02-01'
            WHEN departure_time < DATE '2024-03-01' THEN DATE '2024-03-01' END AS cutoff,
       ${operators/price_values}
FROM price_history
