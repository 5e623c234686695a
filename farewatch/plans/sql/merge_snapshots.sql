SELECT object_key, fetch_date, ${functions/itinerary_count document}::BIGINT AS itineraries,
       len(json_extract(document, '$.data.itineraries[*].legs[*]')) AS legs,
       len(json_extract(document, '$.data.itineraries[*].legs[*].segments[*]')) AS segments,
       document ->> '$.servedBy' AS served_by
FROM (${operators/readable_snapshots})
