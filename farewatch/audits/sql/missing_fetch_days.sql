WITH seen AS (
    SELECT DISTINCT origin, destination, departure_time::DATE AS travel_date, fetch_date
    FROM price_history
),
gaps AS (
    SELECT origin, destination, travel_date, fetch_date + 1 AS gap_start,
           lead(fetch_date) OVER (
               PARTITION BY origin, destination, travel_date ORDER BY fetch_date) - 1 AS gap_end
    FROM seen
)
SELECT *, (gap_end - gap_start + 1)::INTEGER AS missing_days,
       (missing_days - (
           SELECT count(*) FROM (SELECT DISTINCT fetch_date FROM seen)
           WHERE fetch_date BETWEEN gap_start AND gap_end
       ))::INTEGER AS outage_days
FROM gaps
WHERE gap_end >= gap_start
