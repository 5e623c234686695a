SELECT * FROM (${operators/landed_objects})
WHERE ends_with(object_key, '.json') AND fetch_date IS NOT NULL AND document IS NOT NULL
