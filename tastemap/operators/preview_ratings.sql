-- params: min_user=50 min_item=110
SELECT CAST(row_number() OVER (ORDER BY user_id, item_id) AS INTEGER) AS position, user_id, item_id, rating, ts
FROM {{clean_ratings}} AS r
ORDER BY user_id, item_id
LIMIT 10
