WITH staged AS (
    SELECT * RENAME (
        line_id AS row_id, flightNumber AS flight_number, formattedPrice AS formatted_price,
        marketingCarrier AS marketing_carrier, operatingCarrier AS operating_carrier,
        numStops AS num_stops
    )
    FROM (${sources/read_offer_csv})
),
valid AS (${operators/typed_offers_of staged})
SELECT row_id AS line_id, ${plans/new_id} AS id, ${operators/price_values} FROM valid
