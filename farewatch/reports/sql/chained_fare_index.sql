WITH daily AS (${operators/daily_prices}),
days AS (
    SELECT *, lag(fetch_date) OVER (PARTITION BY origin ORDER BY fetch_date) AS previous_date
    FROM (SELECT DISTINCT origin, fetch_date FROM daily)
),
links AS (
    SELECT days.origin, days.fetch_date, count(old.price) AS matched_flights,
           coalesce(exp(avg(ln(new.price / old.price))), 1) AS link_ratio
    FROM days
    JOIN daily new USING (origin, fetch_date)
    LEFT JOIN daily old
      ON old.origin = new.origin AND old.destination = new.destination
     AND old.departure_time = new.departure_time AND old.flight_number = new.flight_number
     AND old.fetch_date = days.previous_date AND new.price / old.price BETWEEN 0.5 AND 2
    GROUP BY ALL
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY origin ORDER BY fetch_date) AS fare_index
FROM links
