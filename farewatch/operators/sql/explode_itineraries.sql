SELECT snapshot_id, itinerary_pos, fetch_date, formattedPrice, coalesce(len(legs), 0)::INTEGER AS legs
FROM (${operators/itineraries_of snapshot_history})
