SELECT *, ${functions/real_date folder} AS fetch_date, ${functions/json_object body} AS document
FROM (SELECT *, string_split(object_key, '/')[-2] AS folder FROM landed_files)
