WITH answers AS (
    SELECT fetch_date, pieces[2] AS route, ${functions/real_date pieces[4][:-6]} AS depart_date,
           ${functions/search_data document} AS data
    FROM (SELECT *, string_split(object_key, '/') AS pieces FROM (${operators/readable_snapshots}))
    WHERE len(pieces) = 4 AND pieces[1] = 'flight_prices' AND depart_date IS NOT NULL
),
corrected AS (
    SELECT snapshot_id, fetch_date, route, depart_date,
           ${functions/search_data json_object('data', data)} AS data
    FROM snapshot_history ANTI JOIN answers USING (fetch_date, route, depart_date)
    UNION ALL BY NAME FROM answers
),
documents AS (
    SELECT fetch_date, data, row_number() OVER (
        ORDER BY route NULLS FIRST, depart_date NULLS FIRST, snapshot_id) AS snapshot_id
    FROM corrected
)
SELECT * FROM (
    ${plans/prices_of_documents}
)
