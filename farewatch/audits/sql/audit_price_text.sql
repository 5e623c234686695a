SELECT shape, count(*) AS row_count, count(price) AS cleaned_rows, min(price) AS min_price,
       max(price) AS max_price,
       coalesce(regexp_matches(reverse(shape), '^[^9]*99?[.,]'), false) AS has_decimals
FROM (
    SELECT regexp_replace(formatted_price, '[0-9]', '9', 'g') AS shape,
           ${functions/price formatted_price} AS price
    FROM staged_offers
)
GROUP BY shape
