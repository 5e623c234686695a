((SELECT coalesce(max(id), 0) FROM price_history) + 1
 + (SELECT coalesce(sum(length), 0)::BIGINT
    FROM (SELECT row_id >> 33 AS run, max(row_id) - min(row_id) + 1 AS length FROM valid GROUP BY 1)
    WHERE run < row_id >> 33)
 + row_id - (SELECT min(other) FROM (SELECT row_id AS other FROM valid)
             WHERE other >> 33 = row_id >> 33))
