-- params: min_user=50 min_item=110
SELECT count(*) AS n_rows, 4 AS n_columns, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM {{clean_ratings}} AS r
