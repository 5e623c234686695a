WITH offered AS (
    SELECT DISTINCT arrives_at AS airport, arrives, leaves, inbound_flight, outbound_flight,
           date_diff('second', arrives, leaves) / 60 AS minutes
    FROM (${operators/connections})
    WHERE arrives_at = leaves_from AND leaves >= arrives
)
SELECT airport, count(*) AS connections, count(*) FILTER (minutes < 60) AS tight,
       count(*) FILTER (leaves::DATE > arrives::DATE) AS overnight,
       median(minutes) AS median_minutes, max(minutes) AS max_minutes
FROM offered
GROUP BY airport
