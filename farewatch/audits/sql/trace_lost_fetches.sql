WITH trips AS (
    SELECT from_entity_id AS origin, to_entity_id AS destination, depart_date::DATE AS depart_date,
           fetch_date, object_key, count(*) AS searches, bool_or(reply_id IS NOT NULL) AS answered
    FROM (${plans/answered_searches})
    WHERE object_key IS NOT NULL
    GROUP BY ALL
),
flagged AS (
    SELECT t.*, o.document IS NOT NULL AS landed,
           json_type(o.document, '$.data.itineraries') = 'ARRAY'
               AND json_array_length(o.document, '$.data.itineraries') = 0 AS no_offers,
           EXISTS (FROM snapshot_history h
                   WHERE h.route = t.origin || '-' || t.destination
                     AND h.fetch_date = t.fetch_date AND h.depart_date = t.depart_date) AS merged,
           EXISTS (FROM price_history p
                   WHERE p.origin = t.origin AND p.destination = t.destination
                     AND p.fetch_date = t.fetch_date
                     AND p.departure_time::DATE = t.depart_date) AS loaded
    FROM trips t LEFT JOIN (${operators/landed_objects}) o USING (object_key)
)
SELECT origin, destination, depart_date, fetch_date, searches, answered, landed, merged, loaded,
       CASE WHEN loaded THEN NULL WHEN no_offers THEN 'no_offers' WHEN merged THEN 'load'
            WHEN landed THEN 'merge' WHEN answered THEN 'landing' ELSE 'fetch' END AS lost_at
FROM flagged
