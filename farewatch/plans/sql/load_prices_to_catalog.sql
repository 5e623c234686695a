WITH offers AS (${operators/typed_offers_of staged_offers})
SELECT id AS old_id, 0 AS load_number, ${operators/price_values}
FROM price_history ANTI JOIN offers USING (fetch_date)
UNION ALL
SELECT NULL, CASE WHEN fetch_date IN (SELECT fetch_date FROM price_history) THEN 2 ELSE 1 END,
       ${operators/price_values}
FROM offers
