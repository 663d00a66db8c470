SELECT item_id, title, main_category, price, store, features, categories, details, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC NULLS LAST, price DESC NULLS LAST,
         title DESC NULLS LAST, main_category DESC NULLS LAST, store DESC NULLS LAST, details DESC NULLS LAST) AS rn
  FROM products)
WHERE rn = 1
