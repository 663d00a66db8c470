{store}
SELECT key, rank::INTEGER AS rank, e.asin AS item_id, e.score AS score
FROM (SELECT key, unnest(l) AS e, generate_subscripts(l, 1) AS rank FROM parsed WHERE l IS NOT NULL)
