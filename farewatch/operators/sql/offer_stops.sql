WITH segments AS (${operators/segments_of snapshot_history})
SELECT fetch_date, formattedPrice, departure, origin, destination,
       (generate_subscripts(stops, 1) - 1)::INTEGER AS stop_pos, unnest(stops) AS airport
FROM (
    ${operators/offers_by fetch_date, formattedPrice, departure}
)
