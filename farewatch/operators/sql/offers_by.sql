-- Rolls the relation "segments" up to one row per key.
SELECT *, len(stops)::INTEGER AS stop_count,
       (CASE WHEN layover = '' THEN 0 ELSE len(string_split(layover, ', ')) END)::INTEGER AS numStops
FROM (
    SELECT *, coalesce(array_to_string(stops, ', '), '') AS layover
    FROM (
        SELECT * EXCLUDE (airports), list_filter(airports, lambda code, i:
            code IS NOT NULL AND list_position(airports, code) = i
            AND code IS DISTINCT FROM origin AND code IS DISTINCT FROM destination) AS stops
        FROM (
            SELECT $1,
                   first(flightNumber ORDER BY place) AS flightNumber,
                   first(origin ORDER BY place) AS origin,
                   first(marketingCarrier ORDER BY place) AS marketingCarrier,
                   first(operatingCarrier ORDER BY place) AS operatingCarrier,
                   first(duration ORDER BY place) AS duration,
                   last(destination ORDER BY place) AS destination,
                   list(destination ORDER BY place) AS airports
            FROM (
                SELECT *, row_number() OVER (
                    ORDER BY snapshot_id, itinerary_pos, leg_pos, segment_pos) AS place
                FROM segments
            )
            GROUP BY $1
        )
    )
)
