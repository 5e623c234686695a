SELECT *, date_diff('second', ${functions/real_time arrival},
                    ${functions/real_time next_departure}) / 60 AS layover_duration
FROM (
    SELECT snapshot_id, itinerary_pos, leg_pos, segment_pos, fetch_date, flightNumber, departure,
           arrival, lead(departure) OVER series AS next_departure,
           lead(arrival) OVER series AS next_arrival
    FROM (${operators/segments_of snapshot_history})
    WINDOW series AS (
        PARTITION BY fetch_date, flightNumber
        ORDER BY departure NULLS FIRST, snapshot_id, itinerary_pos, leg_pos, segment_pos
    )
)
