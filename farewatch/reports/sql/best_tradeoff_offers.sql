WITH offers AS (
    SELECT min(id) AS id, origin, destination, travel_date, fetch_date, price, duration, num_stops
    FROM (${operators/priced_rows})
    WHERE duration > 0 AND num_stops IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM offers a
WHERE NOT EXISTS (
    FROM offers b
    WHERE b.origin = a.origin AND b.destination = a.destination AND b.travel_date = a.travel_date
      AND b.fetch_date = a.fetch_date AND b.id <> a.id
      AND b.price <= a.price AND b.duration <= a.duration AND b.num_stops <= a.num_stops
)
