SELECT fetch_date, formattedPrice, departure, count(*) AS legs,
       count(DISTINCT snapshot_id) AS snapshots,
       count(DISTINCT list_transform(
           segments, lambda s: [s.origin.displayCode, s.destination.displayCode])) AS routings
FROM (${operators/legs_of snapshot_history})
WHERE len(segments) > 0
GROUP BY ALL
HAVING count(*) > 1
