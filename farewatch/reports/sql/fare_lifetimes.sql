WITH days AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER flight AS is_new
    FROM (${operators/daily_prices})
    WINDOW flight AS (
        PARTITION BY origin, destination, departure_time, flight_number ORDER BY fetch_date)
),
runs AS (
    SELECT origin, destination, departure_time, flight_number, spell, price,
           min(fetch_date) AS first_date, max(fetch_date) AS last_date
    FROM (SELECT *, sum(is_new::INTEGER) OVER (
                        PARTITION BY origin, destination, departure_time, flight_number
                        ORDER BY fetch_date) AS spell
          FROM days)
    GROUP BY ALL
),
spells AS (
    SELECT origin, destination, price, lead(price) OVER flight AS next_price,
           (coalesce(lead(first_date) OVER flight, last_date) - first_date)::INTEGER AS days
    FROM runs
    WINDOW flight AS (PARTITION BY origin, destination, departure_time, flight_number ORDER BY spell)
),
counted AS (
    SELECT origin, destination, l.days, count(*) AS at_risk,
           count(*) FILTER (s.days = l.days AND next_price IS NOT NULL) AS changed,
           count(*) FILTER (s.days = l.days AND next_price > price) AS rose
    FROM (SELECT DISTINCT origin, destination, days FROM spells WHERE next_price IS NOT NULL) l
    JOIN spells s USING (origin, destination)
    WHERE s.days >= l.days
    GROUP BY ALL
)
SELECT *, product(1 - changed / at_risk) OVER (
              PARTITION BY origin, destination ORDER BY days) AS survival
FROM counted
