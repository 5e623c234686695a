SELECT origin, destination, (days_ahead // 7)::INTEGER AS weeks_ahead, count(*) AS observations,
       count(DISTINCT travel_date) AS trips, median(lowest_price::DOUBLE) AS median_price,
       median(relative_price) AS median_relative
FROM (${reports/relative_lows})
WHERE trip_days >= 2
GROUP BY ALL
