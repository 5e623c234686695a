WITH searches AS (
    SELECT *, ${functions/real_date depart_date} AS travel_date, requested_at::DATE AS asked_on,
           string_split(coalesce(stops, 'direct,1stop,2stops'), ',') AS choices
    FROM fare_searches
),
suiting AS (
    SELECT search_id, fetch_date, price
    FROM searches s
    JOIN (${operators/priced_rows}) p
      ON p.origin = s.from_entity_id AND p.destination = s.to_entity_id
     AND p.travel_date = s.travel_date AND p.fetch_date <= s.asked_on
    WHERE list_contains(choices, CASE num_stops WHEN 0 THEN 'direct' WHEN 1 THEN '1stop'
                                                WHEN 2 THEN '2stops' END)
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY fetch_date DESC, price) = 1
)
SELECT search_id, fetch_date AS as_of, (asked_on - fetch_date)::INTEGER AS age_days,
       price AS lowest_price
FROM searches LEFT JOIN suiting USING (search_id)
