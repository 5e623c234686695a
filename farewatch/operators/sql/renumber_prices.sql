SELECT row_number() OVER (ORDER BY p.fetch_date, p.id) AS id, p.id AS old_id, fetch_date
FROM price_history p
