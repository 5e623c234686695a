WITH offers AS (
    SELECT *, fetch_date <= max(fetch_date) OVER () - 14 AS is_earlier FROM (${operators/priced_rows})
),
routes AS (
    SELECT origin, destination, median(price::DOUBLE) AS route_median
    FROM offers
    WHERE is_earlier
    GROUP BY ALL
)
SELECT id, price,
       coalesce(route_median, (SELECT median(price::DOUBLE) FROM offers WHERE is_earlier))
           AS baseline_price
FROM offers LEFT JOIN routes USING (origin, destination)
WHERE NOT is_earlier AND EXISTS (FROM routes)
