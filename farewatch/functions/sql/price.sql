try_cast(regexp_replace($1, '[^0-9]', '', 'g') AS INTEGER)
