WITH fares AS (${operators/priced_rows}),
direct AS (
    SELECT origin, destination AS airport, travel_date, fetch_date, min(price) AS direct_price
    FROM fares
    WHERE num_stops = 0
    GROUP BY ALL
),
through AS (
    SELECT origin, string_split(layover, ', ')[1] AS airport, travel_date, fetch_date,
           min(price) AS through_price, first(destination ORDER BY price, destination) AS ticketed_to
    FROM fares
    WHERE num_stops > 0 AND layover <> ''
    GROUP BY ALL
)
SELECT *, direct_price::BIGINT - through_price AS saving
FROM direct JOIN through USING (origin, airport, travel_date, fetch_date)
WHERE through_price < direct_price
