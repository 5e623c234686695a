SELECT *, travel_date - fetch_date AS days_ahead, count(*) OVER trip AS trip_days,
       lowest_price / median(lowest_price::DOUBLE) OVER trip AS relative_price
FROM (${operators/daily_lows})
WHERE fetch_date <= travel_date
WINDOW trip AS (PARTITION BY origin, destination, travel_date)
