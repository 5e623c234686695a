SELECT *, segment.flightNumber AS flightNumber,
       segment.marketingCarrier.name AS marketingCarrier,
       segment.operatingCarrier.name AS operatingCarrier,
       segment.origin.displayCode AS origin, segment.destination.displayCode AS destination
FROM (
    SELECT * EXCLUDE (segments), unnest(segments) AS segment,
           (generate_subscripts(segments, 1) - 1)::INTEGER AS segment_pos
    FROM (${operators/legs_of $1})
)
