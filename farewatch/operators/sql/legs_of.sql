SELECT * EXCLUDE (leg), leg.departure AS departure, leg.arrival AS arrival,
       leg.durationInMinutes AS duration, leg.segments AS segments
FROM (
    SELECT * EXCLUDE (legs), unnest(legs) AS leg,
           (generate_subscripts(legs, 1) - 1)::INTEGER AS leg_pos
    FROM (${operators/itineraries_of $1})
)
