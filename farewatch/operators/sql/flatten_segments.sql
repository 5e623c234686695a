SELECT snapshot_id, itinerary_pos, leg_pos, segment_pos, fetch_date, formattedPrice, departure,
       arrival, duration, flightNumber, marketingCarrier, operatingCarrier, origin, destination
FROM (${operators/segments_of snapshot_history})
