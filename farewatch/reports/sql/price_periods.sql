WITH runs AS (
    SELECT *, row_number() OVER (
                  PARTITION BY origin, destination, departure_time, flight_number ORDER BY fetch_date)
              - row_number() OVER (
                  PARTITION BY origin, destination, departure_time, flight_number, price
                  ORDER BY fetch_date) AS run
    FROM (${operators/daily_prices})
)
SELECT origin, destination, departure_time, flight_number, min(fetch_date) AS valid_from,
       lead(min(fetch_date)) OVER (
           PARTITION BY origin, destination, departure_time, flight_number ORDER BY min(fetch_date)
       ) AS valid_to,
       max(fetch_date) AS last_seen, price, count(*)::INTEGER AS observations
FROM runs
GROUP BY origin, destination, departure_time, flight_number, price, run
