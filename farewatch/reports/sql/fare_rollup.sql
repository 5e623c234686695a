SELECT (4 - bit_count(grouping(travel_month, origin, destination, marketing_carrier)))::INTEGER AS depth,
       travel_month, origin, destination, marketing_carrier, count(*) AS offers,
       count(DISTINCT flight) AS flights, min(price) AS min_price, avg(price) AS mean_price,
       max(price) AS max_price
FROM (
    SELECT *, date_trunc('month', travel_date)::DATE AS travel_month,
           struct_pack(origin, destination, departure_time, flight_number) AS flight
    FROM (${operators/distinct_offers})
)
GROUP BY ROLLUP (travel_month, origin, destination, marketing_carrier)
HAVING count(*) > 0
