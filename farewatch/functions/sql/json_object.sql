(CASE WHEN json_valid($1) THEN CASE WHEN json_type($1) = 'OBJECT' THEN $1 END END)
