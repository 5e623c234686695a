${plans/summarize_offers}
