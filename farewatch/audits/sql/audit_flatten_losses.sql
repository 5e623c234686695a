WITH entries AS (
    SELECT fetch_date, 'snapshot' AS level, coalesce(len(data.itineraries), 0) AS children
    FROM snapshot_history
    UNION ALL
    SELECT fetch_date, 'itinerary', coalesce(len(legs), 0)
    FROM (${operators/itineraries_of snapshot_history})
    UNION ALL
    SELECT fetch_date, 'leg', coalesce(len(segments), 0) FROM (${operators/legs_of snapshot_history})
)
SELECT fetch_date, count(*) FILTER (level = 'snapshot') AS snapshots,
       count(*) FILTER (level = 'snapshot' AND children = 0) AS empty_snapshots,
       count(*) FILTER (level = 'itinerary') AS itineraries,
       count(*) FILTER (level = 'itinerary' AND children = 0) AS empty_itineraries,
       count(*) FILTER (level = 'leg') AS legs,
       count(*) FILTER (level = 'leg' AND children = 0) AS empty_legs,
       coalesce(sum(children) FILTER (level = 'leg'), 0)::BIGINT AS segments
FROM entries
GROUP BY fetch_date
