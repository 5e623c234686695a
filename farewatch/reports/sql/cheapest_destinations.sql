SELECT origin, fetch_date,
       (row_number() OVER (PARTITION BY origin, fetch_date ORDER BY price, destination))::INTEGER
           AS price_rank,
       destination, travel_date, price
FROM (
    SELECT * FROM (${operators/priced_rows})
    WHERE travel_date >= fetch_date
    QUALIFY row_number() OVER (
        PARTITION BY origin, fetch_date, destination ORDER BY price, travel_date) = 1
)
QUALIFY price_rank <= 5
