-- params:
SELECT user_id, item_id, avg(rating) AS rating, max(ts) AS ts
FROM {{coerce_ratings}} AS c
GROUP BY user_id, item_id
