-- The price rows, without ids, of the relation "documents".
WITH segments AS (${operators/segments_of documents}),
staged AS (
    SELECT 0 AS row_id, fetch_date::VARCHAR AS fetch_date, flightNumber AS flight_number,
           formattedPrice AS formatted_price, departure, duration::VARCHAR AS duration,
           marketingCarrier AS marketing_carrier, operatingCarrier AS operating_carrier, origin,
           destination, layover, stop_count::VARCHAR AS num_stops
    FROM (
        ${operators/offers_by fetch_date, formattedPrice, departure}
    )
)
SELECT ${operators/price_values} FROM (${operators/typed_offers_of staged})
