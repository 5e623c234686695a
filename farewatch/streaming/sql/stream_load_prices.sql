SELECT DISTINCT ${operators/price_values} FROM (${operators/typed_offers_of staged_offers})
