SELECT fetch_date, route, depart_date, coalesce(len(data.itineraries), 0)::INTEGER AS itineraries,
       count(*) AS copies, min(snapshot_id) AS first_snapshot_id, max(snapshot_id) AS last_snapshot_id
FROM snapshot_history
GROUP BY fetch_date, route, depart_date, message, data
HAVING count(*) > 1
