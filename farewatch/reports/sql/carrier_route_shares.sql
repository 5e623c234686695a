WITH offers AS (
    SELECT *, price = min(price) OVER (
        PARTITION BY origin, destination, travel_date, fetch_date) AS is_lowest
    FROM (${operators/distinct_offers})
)
SELECT origin, destination, marketing_carrier, count(*) AS offers,
       count(*) / sum(count(*)) OVER (PARTITION BY origin, destination) AS offer_share,
       median(price::DOUBLE) AS median_price, count(DISTINCT (fetch_date, travel_date)) AS contests,
       count(DISTINCT (fetch_date, travel_date)) FILTER (is_lowest) AS wins
FROM offers
GROUP BY origin, destination, marketing_carrier
