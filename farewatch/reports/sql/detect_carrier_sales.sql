WITH daily AS (
    SELECT marketing_carrier, origin, destination, departure_time, flight_number, fetch_date,
           min(price)::BIGINT AS price
    FROM price_history
    WHERE price > 0 AND marketing_carrier <> ''
    GROUP BY ALL
),
compared AS (
    SELECT later.*, earlier.price AS earlier_price, 10 * later.price <= 9 * earlier.price AS is_cut
    FROM daily later
    JOIN daily earlier USING (marketing_carrier, origin, destination, departure_time, flight_number)
    WHERE earlier.fetch_date = later.fetch_date - 7
),
sale_days AS (
    SELECT marketing_carrier, fetch_date,
           fetch_date - (row_number() OVER (
               PARTITION BY marketing_carrier ORDER BY fetch_date))::INTEGER AS sale
    FROM compared
    GROUP BY marketing_carrier, fetch_date
    HAVING count(*) >= 5 AND 2 * count(*) FILTER (is_cut) >= count(*)
)
SELECT marketing_carrier, min(fetch_date) AS sale_start, max(fetch_date) AS sale_end,
       count(*) AS comparisons, count(*) FILTER (is_cut) AS cuts,
       count(DISTINCT (origin, destination)) FILTER (is_cut) AS routes,
       avg(100 * (earlier_price - price) / earlier_price) FILTER (is_cut) AS mean_cut_percent
FROM compared JOIN sale_days USING (marketing_carrier, fetch_date)
GROUP BY marketing_carrier, sale
