SELECT object_key, itinerary_pos, fetch_date,
       itinerary ->> '$.price.formatted' AS formatted_price,
       try_cast(itinerary ->> '$.price.bagsIncluded' AS BOOLEAN) AS bags_included,
       itinerary ->> '$.seatsLeft' AS seats_left, cached, served_by
FROM (
    SELECT object_key, fetch_date, cached, served_by, unnest(entries) AS itinerary,
           (generate_subscripts(entries, 1) - 1)::INTEGER AS itinerary_pos
    FROM (
        SELECT *, json_extract(document, '$.data.itineraries[*]') AS entries,
               try_cast(document ->> '$.cached' AS BOOLEAN) AS cached,
               document ->> '$.servedBy' AS served_by
        FROM (${operators/readable_snapshots})
    )
)
