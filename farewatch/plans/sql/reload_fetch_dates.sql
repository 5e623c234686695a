WITH staged AS (
    SELECT fetch_date, count(*) AS n, sum(price)::BIGINT AS total
    FROM (${operators/typed_offers_of staged_offers})
    GROUP BY ALL
),
loaded AS (
    SELECT fetch_date, count(*) AS n, sum(price)::BIGINT AS total FROM price_history GROUP BY ALL
)
SELECT fetch_date, staged.n IS NOT NULL AS replaced, coalesce(loaded.n, 0) AS rows_before,
       coalesce(staged.n, loaded.n) AS rows_after,
       CASE WHEN replaced THEN staged.total ELSE loaded.total END AS price_sum
FROM staged FULL JOIN loaded USING (fetch_date)
