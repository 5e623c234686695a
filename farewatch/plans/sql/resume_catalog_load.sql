SELECT id AS old_id, ${operators/price_values} FROM price_history
UNION ALL
SELECT NULL, ${operators/price_values} FROM (${plans/resume_load})
