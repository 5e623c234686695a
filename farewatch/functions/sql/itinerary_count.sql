coalesce(json_array_length($1, '$.data.itineraries'), 0)::INTEGER
