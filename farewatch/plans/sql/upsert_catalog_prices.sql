SELECT old_id, ${operators/price_values} FROM (${plans/upsert_prices})
