WITH fetches AS (
    SELECT origin, destination, departure_time::DATE AS travel_date, fetch_date,
           list(DISTINCT departure_time::VARCHAR || '|' || flight_number) AS flights
    FROM price_history
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(fetch_date) OVER series AS previous_date, lag(flights) OVER series AS before,
           coalesce(flatten(list(flights) OVER (
               series ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)), []) AS long_before
    FROM fetches
    WINDOW series AS (PARTITION BY origin, destination, travel_date ORDER BY fetch_date)
)
SELECT origin, destination, travel_date, fetch_date, previous_date,
       len(list_filter(flights, lambda f: f IN before)) AS kept,
       len(list_filter(flights, lambda f: f NOT IN before)) AS added,
       len(list_filter(before, lambda f: f NOT IN flights)) AS withdrawn,
       len(list_filter(flights, lambda f: f NOT IN before AND f IN long_before)) AS returned
FROM compared
WHERE previous_date IS NOT NULL
