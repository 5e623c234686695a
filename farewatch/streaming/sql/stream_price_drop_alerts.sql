WITH lows AS (${operators/daily_lows})
SELECT *, 100 * (previous_low::DOUBLE - price) / previous_low AS drop_percent
FROM (
    SELECT origin, destination, travel_date, today.fetch_date, today.lowest_price AS price,
           min(earlier.lowest_price) AS previous_low
    FROM lows today JOIN lows earlier USING (origin, destination, travel_date)
    WHERE earlier.fetch_date < today.fetch_date
    GROUP BY ALL
)
WHERE 10 * price::BIGINT <= 9 * previous_low::BIGINT
