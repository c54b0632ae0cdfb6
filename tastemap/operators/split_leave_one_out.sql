-- params: min_user=50 min_item=110
SELECT user_id, item_id, rating, ts,
  CASE WHEN item_id = max(item_id) OVER (PARTITION BY user_id) THEN 'test' ELSE 'train' END AS split
FROM {{clean_ratings}} AS r
