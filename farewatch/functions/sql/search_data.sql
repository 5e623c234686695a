from_json($1 -> '$.data', '{"itineraries": [{
    "price": {"formatted": "VARCHAR"},
    "legs": [{
        "departure": "VARCHAR", "arrival": "VARCHAR", "durationInMinutes": "BIGINT",
        "segments": [{
            "flightNumber": "VARCHAR",
            "marketingCarrier": {"name": "VARCHAR"}, "operatingCarrier": {"name": "VARCHAR"},
            "origin": {"displayCode": "VARCHAR"}, "destination": {"displayCode": "VARCHAR"}
        }]
    }]
}]}')
