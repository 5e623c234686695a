WITH spread AS (
    SELECT id, origin, destination, travel_date, fetch_date, price,
           median(price::DOUBLE) OVER trip AS median_price, mad(price::DOUBLE) OVER trip AS deviation
    FROM (${operators/distinct_offers})
    WINDOW trip AS (PARTITION BY origin, destination, travel_date)
)
SELECT *, CASE WHEN price < median_price THEN 'low' ELSE 'high' END AS side
FROM spread
WHERE deviation > 0 AND abs(price - median_price) > 5 * deviation
