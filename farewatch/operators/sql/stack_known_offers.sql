FROM price_history UNION ALL BY NAME FROM (${operators/conform_offers})
