${plans/summarize_offers}
ORDER BY fetch_date, formattedPrice NULLS FIRST, departure NULLS FIRST
LIMIT 1000
