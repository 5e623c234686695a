SELECT snapshot_id, itinerary_pos, leg_pos, segment_pos, fetch_date, arrives_at, leaves_from,
       arrives_at <> leaves_from AS changes_airport,
       date_diff('second', arrives, leaves) / 60 AS layover_minutes
FROM (${operators/connections})
