WITH documents AS (
    SELECT object_key AS snapshot_id, fetch_date, ${functions/search_data document} AS data
    FROM (${operators/readable_snapshots})
)
SELECT * FROM (
    ${plans/prices_of_documents}
)
