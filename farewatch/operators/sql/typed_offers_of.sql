SELECT row_id, ${functions/real_date fetch_date} AS fetch_date, flight_number, origin, destination,
       ${functions/price formatted_price} AS price,
       ${functions/real_time departure} AS departure_time,
       ${functions/whole_number duration} AS duration,
       nullif(marketing_carrier, '') AS marketing_carrier,
       nullif(operating_carrier, '') AS operating_carrier,
       nullif(layover, '') AS layover, ${functions/whole_number num_stops} AS num_stops
FROM $1 s
WHERE ${functions/real_date s.fetch_date} IS NOT NULL
  AND ${functions/real_time s.departure} IS NOT NULL
  AND length(s.flight_number) BETWEEN 1 AND 50
  AND length(s.origin) BETWEEN 1 AND 10 AND length(s.destination) BETWEEN 1 AND 10
  AND coalesce(length(s.layover), 0) <= 50
  AND coalesce(length(s.marketing_carrier), 0) <= 100
  AND coalesce(length(s.operating_carrier), 0) <= 100
  AND (coalesce(s.duration, '') = '' OR ${functions/whole_number s.duration} IS NOT NULL)
  AND (coalesce(s.num_stops, '') = '' OR ${functions/whole_number s.num_stops} IS NOT NULL)
  AND (coalesce(s.formatted_price, '') = '' OR ${functions/price s.formatted_price} IS NOT NULL)
