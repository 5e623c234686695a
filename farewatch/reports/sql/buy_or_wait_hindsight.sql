WITH lows AS (SELECT * FROM (${operators/daily_lows}) WHERE fetch_date <= travel_date)
SELECT today.*, later.lowest_price AS best_later_price,
       (later.fetch_date - today.fetch_date)::INTEGER AS wait_days,
       today.lowest_price::BIGINT - later.lowest_price AS saving,
       CASE WHEN saving > 0 THEN 'wait' ELSE 'buy' END AS advice
FROM lows today
LEFT JOIN lows later
  ON later.origin = today.origin AND later.destination = today.destination
 AND later.travel_date = today.travel_date AND later.fetch_date > today.fetch_date
QUALIFY row_number() OVER (
    PARTITION BY today.origin, today.destination, today.travel_date, today.fetch_date
    ORDER BY later.lowest_price, later.fetch_date
) = 1
