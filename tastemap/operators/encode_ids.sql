-- params: min_user=50 min_item=110
SELECT 'user' AS kind, id, CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT user_id AS id FROM {{clean_ratings}} AS r) AS u
UNION ALL
SELECT 'item' AS kind, id, CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT item_id AS id FROM {{clean_ratings}} AS r) AS i
