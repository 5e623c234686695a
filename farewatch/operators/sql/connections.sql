WITH segments AS (${operators/segments_of snapshot_history})
SELECT a.snapshot_id, a.itinerary_pos, a.leg_pos, a.segment_pos, a.fetch_date,
       a.destination AS arrives_at, b.origin AS leaves_from,
       a.flightNumber AS inbound_flight, b.flightNumber AS outbound_flight,
       ${functions/real_time a.segment.arrival} AS arrives,
       ${functions/real_time b.segment.departure} AS leaves
FROM segments a
JOIN segments b
  ON (a.snapshot_id, a.itinerary_pos, a.leg_pos) = (b.snapshot_id, b.itinerary_pos, b.leg_pos)
 AND b.segment_pos = a.segment_pos + 1
