WITH price_history AS (${streaming/corrected_prices})
SELECT * EXCLUDE (previous_date) FROM (${streaming/stream_latest_fares})
