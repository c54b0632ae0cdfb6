-- params: min_user=50 min_item=110
SELECT user_id, list(item_id ORDER BY item_id) AS items, CAST(count(*) AS INTEGER) AS n_items,
  (SELECT count(DISTINCT item_id) FROM {{clean_ratings}} AS c) AS catalogue_size
FROM {{clean_ratings}} AS r
GROUP BY user_id
