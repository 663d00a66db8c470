{store}
SELECT key, list_transform(list_slice(l, 1, 10), lambda e: {'item_id': e.asin, 'score': e.score}) AS items,
       len(list_slice(l, 1, 10))::INTEGER AS count
FROM parsed
