WITH lows AS (SELECT *, max(fetch_date) OVER () - 7 AS cutoff FROM (${operators/daily_lows})),
days AS (
    SELECT origin, destination, travel_date, cutoff + unnest([1, 2, 3, 4, 5, 6, 7]) AS forecast_date,
           last_price
    FROM (
        SELECT origin, destination, travel_date, cutoff, arg_max(lowest_price, fetch_date) AS last_price
        FROM lows
        WHERE cutoff - fetch_date BETWEEN 0 AND 6
        GROUP BY ALL
    )
)
SELECT days.*, lowest_price AS actual_price
FROM days
LEFT JOIN (SELECT * RENAME (fetch_date AS forecast_date) FROM lows)
    USING (origin, destination, travel_date, forecast_date)
WHERE forecast_date <= travel_date
