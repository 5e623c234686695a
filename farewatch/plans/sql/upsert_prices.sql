WITH latest AS (
    SELECT *, struct_pack(price, duration, marketing_carrier, operating_carrier, layover, num_stops) AS new
    FROM (${operators/typed_offers_of staged_offers})
    QUALIFY row_id = max(row_id) OVER (
        PARTITION BY fetch_date, flight_number, origin, destination, departure_time)
),
stored AS (
    SELECT *, struct_pack(price, duration, marketing_carrier, operating_carrier, layover, num_stops) AS old
    FROM price_history
),
merged AS (
    SELECT id AS old_id, fetch_date, flight_number, origin, destination, departure_time,
           CASE WHEN row_id IS NULL THEN old ELSE new END AS kept,
           CASE WHEN id IS NULL THEN 'inserted'
                WHEN row_id IS NOT NULL AND new IS DISTINCT FROM old THEN 'updated'
                ELSE 'unchanged' END AS change_kind
    FROM stored
    FULL JOIN latest USING (fetch_date, flight_number, origin, destination, departure_time)
)
SELECT old_id, ${operators/price_values}, change_kind FROM (SELECT *, kept.* FROM merged)
