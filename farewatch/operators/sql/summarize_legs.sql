WITH segments AS (${operators/segments_of snapshot_history})
SELECT snapshot_id, itinerary_pos, leg_pos, fetch_date, flightNumber, formattedPrice, departure,
       duration, marketingCarrier, operatingCarrier, origin, destination, layover, numStops
FROM (
    ${operators/offers_by snapshot_id, itinerary_pos, leg_pos, fetch_date, formattedPrice, departure}
)
