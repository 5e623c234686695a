WITH segments AS (${operators/segments_of snapshot_history})
SELECT fetch_date, flightNumber, formattedPrice, departure, duration, marketingCarrier,
       operatingCarrier, origin, destination, layover, numStops
FROM (
    ${operators/offers_by fetch_date, formattedPrice, departure}
)
