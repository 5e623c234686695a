SELECT search_id, requested_at::DATE AS fetch_date,
       CASE WHEN regexp_full_match(from_entity_id, '[A-Za-z0-9]+')
             AND regexp_full_match(to_entity_id, '[A-Za-z0-9]+')
             AND ${functions/real_date depart_date} IS NOT NULL
            THEN 'flight_prices/' || from_entity_id || '-' || to_entity_id || '/'
                 || fetch_date || '/' || depart_date || '.json' END AS object_key
FROM fare_searches
