SELECT * EXCLUDE (itinerary), itinerary.price.formatted AS formattedPrice, itinerary.legs AS legs
FROM (
    SELECT * EXCLUDE (data), unnest(data.itineraries) AS itinerary,
           (generate_subscripts(data.itineraries, 1) - 1)::INTEGER AS itinerary_pos
    FROM $1
)
