WITH cells AS (
    FROM (SELECT * EXCLUDE (line_id, malformed) FROM (${sources/read_offer_csv}) WHERE NOT malformed)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (file_name))))
)
SELECT file_name, column_name,
       CASE count(text)
           WHEN 0 THEN 'string'
           WHEN count(${functions/whole_number text}) THEN 'int'
           WHEN count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, '-?[0-9]+')) THEN 'bigint'
           WHEN count(${functions/real_date text}) THEN 'date'
           WHEN count(${functions/real_time text}) THEN 'timestamp'
           ELSE 'string' END AS inferred_type,
       count(text) AS filled, count(*) FILTER (regexp_full_match(text, '0[0-9]+')) AS leading_zeros
FROM cells
GROUP BY file_name, column_name
