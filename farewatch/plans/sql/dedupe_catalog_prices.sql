SELECT id, ${operators/price_values} FROM (${plans/dedupe_price_history})
