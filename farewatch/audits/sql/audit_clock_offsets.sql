WITH legs AS (
    SELECT segments[1].origin.displayCode AS origin,
           segments[-1].destination.displayCode AS destination,
           ${functions/real_time departure} AS leaves,
           date_diff('second', leaves, ${functions/real_time arrival}) / 60 - duration AS offset_minutes
    FROM (${operators/legs_of snapshot_history})
),
offsets AS (
    SELECT origin, destination, offset_minutes, count(*) AS legs,
           min(leaves) AS first_departure, max(leaves) AS last_departure
    FROM legs
    WHERE origin IS NOT NULL AND destination IS NOT NULL AND offset_minutes IS NOT NULL
    GROUP BY ALL
)
SELECT *, legs / sum(legs) OVER (PARTITION BY origin, destination) AS share_of_route,
       offset_minutes % 15 = 0 AND abs(offset_minutes) <= 26 * 60 AS is_possible
FROM offsets
