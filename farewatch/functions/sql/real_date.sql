(CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d') AND NOT starts_with($1, '0000')
      THEN try_cast($1 AS DATE) END)
