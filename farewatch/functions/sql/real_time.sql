(CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
       AND NOT starts_with($1, '0000')
      THEN try_cast($1 AS TIMESTAMP) END)
