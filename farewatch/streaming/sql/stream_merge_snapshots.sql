SELECT object_key, snapshot.document IS NOT NULL AS merged, snapshot.fetch_date,
       CASE WHEN merged THEN ${functions/itinerary_count snapshot.document} END AS itineraries
FROM landed_files LEFT JOIN (${operators/readable_snapshots}) snapshot USING (object_key)
