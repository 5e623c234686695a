WITH trips AS (
    SELECT origin, destination, travel_date, max(fetch_date) AS last_fetch_date,
           arg_max(lowest_price, fetch_date) AS current_price, min(lowest_price) AS record_price,
           first(fetch_date ORDER BY lowest_price, fetch_date) AS record_date
    FROM (${operators/daily_lows})
    GROUP BY ALL
)
SELECT trip.*, near.travel_date AS best_nearby_date, near.current_price AS best_nearby_price
FROM trips trip JOIN trips near USING (origin, destination)
WHERE abs(trip.travel_date - near.travel_date) <= 3
QUALIFY row_number() OVER (
    PARTITION BY origin, destination, trip.travel_date ORDER BY near.current_price, near.travel_date
) = 1
