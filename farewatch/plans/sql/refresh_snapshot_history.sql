WITH old AS (
    SELECT 'flight_prices/' || route || '/' || fetch_date || '/' || depart_date || '.json' AS object_key,
           min(snapshot_id) AS old_id
    FROM snapshot_history
    GROUP BY ALL
),
snapshots AS (
    SELECT *, string_split(object_key, '/') AS pieces, pieces[-1][:-6] AS stem
    FROM (${plans/merge_snapshots}) LEFT JOIN old USING (object_key)
)
SELECT object_key,
       coalesce(old_id, (SELECT greatest(max(snapshot_id), 0) FROM snapshot_history)
                        + row_number() OVER (PARTITION BY old_id ORDER BY object_key)) AS snapshot_id,
       old_id, fetch_date, CASE WHEN len(pieces) = 4 THEN pieces[2] END AS route,
       ${functions/real_date stem} AS depart_date, itineraries, segments
FROM snapshots
