SELECT regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g') AS field_path,
       CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
            WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' ELSE lower(node.type)
       END AS json_type,
       count(*) AS occurrences, count(DISTINCT object_key) AS documents,
       min(fetch_date) AS first_seen, max(fetch_date) AS last_seen
FROM (${operators/readable_snapshots}) snapshot, json_tree(snapshot.document) node
WHERE node.fullkey <> '$'
GROUP BY ALL
