SELECT object_key, modified_at, fetch_date FROM (${operators/landed_objects})
