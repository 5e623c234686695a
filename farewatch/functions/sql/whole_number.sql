(CASE WHEN regexp_full_match($1, '-?[0-9]+') THEN try_cast($1 AS INTEGER) END)
