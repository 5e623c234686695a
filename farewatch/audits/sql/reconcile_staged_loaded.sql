WITH staged AS (
    SELECT fetch_date, flight_number, origin, destination, departure_time, min(price) AS price,
           true AS present
    FROM (
        SELECT ${functions/real_date fetch_date} AS fetch_date, flight_number, origin, destination,
               ${functions/real_time departure} AS departure_time,
               ${functions/price formatted_price} AS price
        FROM staged_offers
    )
    WHERE fetch_date IS NOT NULL AND departure_time IS NOT NULL
      AND flight_number <> '' AND origin <> '' AND destination <> ''
    GROUP BY ALL
),
loaded AS (
    SELECT fetch_date, flight_number, origin, destination, departure_time, min(price) AS price,
           true AS present
    FROM price_history
    WHERE fetch_date IN (SELECT fetch_date FROM staged)
    GROUP BY ALL
)
SELECT fetch_date, count(*) FILTER (l.present IS NULL) AS only_staged,
       count(*) FILTER (s.present IS NULL) AS only_loaded,
       count(*) FILTER (s.present AND l.present AND s.price IS NOT DISTINCT FROM l.price) AS same_price,
       count(*) FILTER (s.present AND l.present AND s.price IS DISTINCT FROM l.price) AS other_price
FROM staged s
FULL JOIN loaded l USING (fetch_date, flight_number, origin, destination, departure_time)
GROUP BY ALL
