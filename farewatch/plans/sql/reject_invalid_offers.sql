WITH rules(column_name, kind, required, max_length) AS (VALUES
    ('fetch_date', 'date', true, NULL),
    ('flight_number', 'text', true, 50),
    ('formatted_price', 'price', false, NULL),
    ('departure', 'time', true, NULL),
    ('duration', 'number', false, NULL),
    ('marketing_carrier', 'text', false, 100),
    ('operating_carrier', 'text', false, 100),
    ('origin', 'text', true, 10),
    ('destination', 'text', true, 10),
    ('layover', 'text', false, 50),
    ('num_stops', 'number', false, NULL)
),
cells AS (
    FROM staged_offers
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT row_id, column_name,
       CASE WHEN coalesce(raw_value, '') = '' THEN CASE WHEN required THEN 'missing' END
            WHEN length(raw_value) > max_length THEN 'too_long'
            WHEN kind = 'date' AND ${functions/real_date raw_value} IS NULL
              OR kind = 'time' AND ${functions/real_time raw_value} IS NULL
              OR kind = 'price' AND ${functions/price raw_value} IS NULL
              OR kind = 'number' AND ${functions/whole_number raw_value} IS NULL
            THEN 'unparsable' END AS reason,
       raw_value
FROM cells JOIN rules USING (column_name)
WHERE reason IS NOT NULL
