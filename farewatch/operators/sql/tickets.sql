SELECT * FROM (
    SELECT fetch_date, legs[1].segments[1].origin.displayCode AS origin,
           legs[1].segments[-1].destination.displayCode AS destination,
           ${functions/real_time legs[1].departure} AS departure_time,
           ${functions/real_time legs[1].arrival} AS arrival_time,
           ${functions/price formattedPrice} AS price
    FROM (${operators/itineraries_of snapshot_history})
    WHERE len(legs) = 1
)
WHERE origin <> destination AND departure_time IS NOT NULL AND arrival_time IS NOT NULL
