WITH segments AS (
    SELECT *, lag(destination) OVER leg AS came_to, lag(segment.arrival) OVER leg AS came_at,
           first(origin) OVER leg AS leg_origin,
           count(*) OVER (PARTITION BY snapshot_id, itinerary_pos, leg_pos, destination) AS visits
    FROM (${operators/segments_of snapshot_history})
    WINDOW leg AS (PARTITION BY snapshot_id, itinerary_pos, leg_pos ORDER BY segment_pos)
),
findings AS (
    SELECT snapshot_id, itinerary_pos, leg_pos, unnest([
        CASE WHEN origin IS NULL OR destination IS NULL THEN 'missing_airport' END,
        CASE WHEN came_to <> origin THEN 'broken_chain' END,
        CASE WHEN destination = leg_origin OR destination IS NOT NULL AND visits > 1 THEN 'revisit' END,
        CASE WHEN ${functions/real_time segment.departure} < ${functions/real_time came_at}
             THEN 'overlap' END,
        CASE WHEN ${functions/real_time departure} IS NULL THEN 'bad_departure' END,
        CASE WHEN coalesce(duration, 0) <= 0 THEN 'bad_duration' END
    ]) AS problem, fetch_date
    FROM segments
)
SELECT DISTINCT * FROM findings WHERE problem IS NOT NULL
