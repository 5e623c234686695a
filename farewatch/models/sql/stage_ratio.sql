least(greatest(coalesce(median(relative_price) FILTER ($1), 1), 0.5), 2)
