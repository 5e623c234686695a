WITH reloaded AS (${plans/reloaded_prices})
FROM (WITH price_history AS (FROM reloaded) FROM (${streaming/stream_latest_fares}))
