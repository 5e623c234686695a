SELECT origin, coalesce(layover, '') AS layover, destination, count(*) AS estimated_rows,
       (SELECT count(*) FROM price_history) AS total_rows
FROM price_history
GROUP BY 1, 2, 3
HAVING 1000 * count(*) >= (SELECT count(*) FROM price_history)
