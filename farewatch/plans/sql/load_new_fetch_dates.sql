WITH staged AS (
    SELECT fetch_date, count(*) AS valid_rows
    FROM (${operators/typed_offers_of staged_offers})
    GROUP BY ALL
),
loaded AS (SELECT fetch_date, count(*) AS loaded_rows FROM price_history GROUP BY ALL)
SELECT fetch_date, valid_rows,
       CASE WHEN loaded_rows IS NULL THEN valid_rows ELSE 0 END AS appended_rows,
       coalesce(loaded_rows, valid_rows) AS table_rows
FROM staged LEFT JOIN loaded USING (fetch_date)
