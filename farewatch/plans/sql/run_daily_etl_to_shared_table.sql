WITH offers AS (
    SELECT *, struct_pack(${operators/price_values}) AS offer FROM (${plans/run_daily_etl})
),
loaded AS (SELECT struct_pack(${operators/price_values}) AS offer FROM price_history)
SELECT id AS old_id, ${operators/price_values} FROM price_history
UNION ALL
SELECT NULL, ${operators/price_values}
FROM offers ANTI JOIN loaded ON offers.offer IS NOT DISTINCT FROM loaded.offer
