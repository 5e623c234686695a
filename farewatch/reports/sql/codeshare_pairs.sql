WITH listings AS (
    SELECT marketing_carrier, operating_carrier, struct_pack(origin, destination) AS route,
           struct_pack(origin, destination, departure_time, flight_number) AS flight
    FROM price_history
    WHERE marketing_carrier <> '' AND operating_carrier <> ''
),
sellers AS (SELECT marketing_carrier, count(DISTINCT flight) AS programme FROM listings GROUP BY ALL),
pairs AS (
    SELECT marketing_carrier, operating_carrier, count(DISTINCT flight) AS flights,
           count(DISTINCT route) AS routes
    FROM listings
    WHERE marketing_carrier <> operating_carrier
    GROUP BY ALL
)
SELECT p.*, flights / programme AS share_of_seller, EXISTS (
    FROM pairs r
    WHERE r.marketing_carrier = p.operating_carrier AND r.operating_carrier = p.marketing_carrier
) AS mutual
FROM pairs p JOIN sellers USING (marketing_carrier)
