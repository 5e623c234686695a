SELECT search_id, object_key,
       CASE WHEN object_key IS NULL THEN 'invalid' WHEN reply_id IS NULL THEN 'failed'
            WHEN is_landed THEN 'landed' ELSE 'replaced' END AS outcome,
       reply_id, CASE WHEN is_landed THEN ${functions/itinerary_count body} END AS itineraries
FROM (${plans/answered_searches})
