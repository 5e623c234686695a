WITH valid AS (${operators/typed_offers_of staged_offers}),
missing AS (
    SELECT min(row_id) AS row_id, ${operators/price_values}
    FROM (
        SELECT row_id, ${operators/price_values} FROM valid
        UNION ALL
        SELECT NULL, ${operators/price_values} FROM price_history
    )
    GROUP BY ALL
    HAVING count(row_id) = count(*)
)
SELECT row_id, ${plans/new_id} AS id, ${operators/price_values} FROM missing
