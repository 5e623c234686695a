WITH offers AS (${operators/typed_offers_of staged_offers})
SELECT id, ${operators/price_values} FROM price_history ANTI JOIN offers USING (fetch_date)
UNION ALL
SELECT (SELECT greatest(max(id), 0) FROM price_history) + row_number() OVER (ORDER BY row_id),
       ${operators/price_values}
FROM offers
