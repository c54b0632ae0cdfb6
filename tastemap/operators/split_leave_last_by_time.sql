-- params: min_user=50 min_item=110
SELECT user_id, item_id, rating, ts,
  CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, item_id DESC) = 1 THEN 'test' ELSE 'train' END AS split
FROM {{clean_ratings}} AS r
