-- params:
SELECT * FROM {{read_ratings}} AS l
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
