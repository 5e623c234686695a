WITH documents AS (
    SELECT search_id AS snapshot_id, fetch_date, ${functions/search_data body} AS data
    FROM (${plans/answered_searches})
    WHERE is_landed
)
SELECT * FROM (
    ${plans/prices_of_documents}
)
