SELECT snapshot_id, fetch_date,
       CASE WHEN regexp_full_match(pieces[-3], '[A-Za-z0-9]+-[A-Za-z0-9]+') THEN pieces[-3] END AS route,
       ${functions/real_date stem} AS depart_date,
       CASE WHEN json_type(document, '$.message') = 'VARCHAR' THEN document ->> '$.message' END AS message,
       ${functions/itinerary_count document} AS itineraries
FROM (${operators/readable_snapshots})
JOIN (SELECT object_key, row_number() OVER (ORDER BY object_key) AS snapshot_id,
             string_split(object_key, '/') AS pieces, split_part(pieces[-1], '.json', 1) AS stem
      FROM landed_files) USING (object_key)
