WITH lows AS (${operators/daily_lows})
SELECT origin, destination, travel_date, today.fetch_date, today.lowest_price,
       count(*)::INTEGER AS week_days, avg(week.lowest_price) AS week_mean,
       min(week.lowest_price) AS week_min, max(week.lowest_price) AS week_max,
       today.lowest_price / avg(week.lowest_price) AS ratio_to_mean
FROM lows today JOIN lows week USING (origin, destination, travel_date)
WHERE today.fetch_date - week.fetch_date BETWEEN 0 AND 6
GROUP BY origin, destination, travel_date, today.fetch_date, today.lowest_price
