WITH tickets AS (
    SELECT DISTINCT *, departure_time::DATE AS travel_date FROM (${operators/tickets}) WHERE price > 0
),
singles AS (
    SELECT fetch_date, origin, destination, travel_date, min(price) AS through_price
    FROM tickets
    GROUP BY ALL
),
pairs AS (
    SELECT a.fetch_date, a.origin, b.destination, a.travel_date,
           min(a.price::BIGINT + b.price) AS split_price,
           first(a.destination ORDER BY a.price::BIGINT + b.price, a.destination) AS via_airport
    FROM tickets a JOIN tickets b ON b.fetch_date = a.fetch_date AND b.origin = a.destination
    WHERE date_diff('second', a.arrival_time, b.departure_time) BETWEEN 2 * 3600 AND 24 * 3600
    GROUP BY ALL
)
SELECT *, through_price - split_price AS saving
FROM singles JOIN pairs USING (fetch_date, origin, destination, travel_date)
