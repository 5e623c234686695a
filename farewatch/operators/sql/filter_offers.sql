SELECT snapshot_id, itinerary_pos, fetch_date, route,
       ${functions/real_time legs[1].departure} AS departure_time,
       (len(legs[1].segments) - 1)::INTEGER AS stops, ${functions/price formattedPrice} AS price
FROM (${operators/itineraries_of snapshot_history})
WHERE len(legs) = 1 AND len(legs[1].segments) BETWEEN 1 AND 3
  AND legs[1].segments[1].origin.displayCode || '-'
      || legs[1].segments[-1].destination.displayCode = route
  AND departure_time::DATE = depart_date
