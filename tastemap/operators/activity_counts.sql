-- params: min_user=50 min_item=110
SELECT 'user' AS kind, user_id AS id, count(*) AS n FROM {{clean_ratings}} AS r GROUP BY user_id
UNION ALL
SELECT 'item' AS kind, item_id AS id, count(*) AS n FROM {{clean_ratings}} AS r GROUP BY item_id
