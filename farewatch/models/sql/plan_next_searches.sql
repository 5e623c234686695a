WITH lows AS (
    SELECT *, max(fetch_date) OVER () + 1 AS next_day,
           lag(lowest_price) OVER (
               PARTITION BY origin, destination, travel_date ORDER BY fetch_date) AS previous_price
    FROM (${operators/daily_lows})
),
trips AS (
    SELECT origin, destination, travel_date, next_day,
           (next_day - max(fetch_date))::INTEGER AS age_days,
           (count(*) FILTER (lowest_price <> previous_price) + 1) * age_days
               / (max(fetch_date) - min(fetch_date) + 2) AS missed_changes
    FROM lows
    WHERE travel_date >= next_day
    GROUP BY origin, destination, travel_date, next_day
)
SELECT greatest((next_day - DATE '1970-01-01') * 10000000000, (SELECT max(search_id) FROM fare_searches))
           + priority AS search_id,
       next_day::TIMESTAMP AS requested_at, origin AS from_entity_id, destination AS to_entity_id,
       travel_date::VARCHAR AS depart_date, NULL::VARCHAR AS market, NULL::VARCHAR AS locale,
       NULL::VARCHAR AS currency, NULL::VARCHAR AS stops, NULL::VARCHAR AS cabin_class,
       NULL::VARCHAR AS adults, NULL::VARCHAR AS sort_order, priority, age_days, missed_changes,
       regexp_full_match(origin, '[A-Za-z0-9]+') AND regexp_full_match(destination, '[A-Za-z0-9]+')
           AS is_sendable
FROM (SELECT *, row_number() OVER (
                    ORDER BY missed_changes DESC, travel_date, origin, destination) AS priority
      FROM trips)
