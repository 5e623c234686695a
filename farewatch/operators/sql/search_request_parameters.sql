SELECT search_id, parameter.key AS param_name, requested_at::DATE AS fetch_date,
       parameter.value AS param_value
FROM (
    SELECT *, unnest(map_entries(MAP {
        'fromEntityId': from_entity_id,
        'toEntityId': to_entity_id,
        'departDate': depart_date,
        'market': coalesce(market, 'IN'),
        'locale': coalesce(locale, 'en-US'),
        'currency': coalesce(currency, 'INR'),
        'stops': coalesce(stops, 'direct,1stop,2stops'),
        'cabinClass': coalesce(cabin_class, 'economy'),
        'adults': coalesce(adults, '1'),
        'sort': coalesce(sort_order, 'cheapest_first')
    })) AS parameter
    FROM fare_searches
)
