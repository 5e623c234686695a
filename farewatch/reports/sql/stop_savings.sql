WITH picks AS (
    SELECT * FROM (${operators/priced_rows})
    WHERE duration > 0 AND num_stops >= 0
    QUALIFY row_number() OVER (
        PARTITION BY origin, destination, travel_date, fetch_date, num_stops ORDER BY price, duration
    ) = 1
)
SELECT origin, destination, stopping.num_stops, count(*) AS comparisons,
       count(*) FILTER (stopping.price < direct.price) AS cheaper,
       median(stopping.price / direct.price) AS median_price_ratio,
       median(stopping.duration::DOUBLE - direct.duration) AS median_extra_minutes
FROM picks stopping JOIN picks direct USING (origin, destination, travel_date, fetch_date)
WHERE stopping.num_stops > 0 AND direct.num_stops = 0
GROUP BY ALL
