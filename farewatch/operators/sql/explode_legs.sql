SELECT snapshot_id, fetch_date, itinerary_pos, formattedPrice, leg_pos, departure, arrival, duration,
       coalesce(len(segments), 0)::INTEGER AS segments
FROM (${operators/legs_of snapshot_history})
