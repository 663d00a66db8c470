SELECT *, CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+(\.[0-9]+)?') THEN trim(price)::DOUBLE END AS price_value
FROM products
