WITH cells AS (
    FROM (SELECT fetch_date, COLUMNS(* EXCLUDE (id, fetch_date))::VARCHAR FROM price_history)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (fetch_date))))
),
profile AS (
    SELECT fetch_date, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
           count(DISTINCT text) AS distinct_count,
           max(length(text)) FILTER (
               column_name NOT IN ('price', 'departure_time', 'duration', 'num_stops')
           )::INTEGER AS max_length
    FROM cells
    GROUP BY ALL
)
SELECT *, null_count * (sum(row_count) OVER all_dates - row_count)
          > 2 * row_count * (sum(null_count) OVER all_dates - null_count) AS null_jump
FROM profile
WINDOW all_dates AS (PARTITION BY column_name)
