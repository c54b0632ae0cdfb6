-- params: min_user=50
SELECT d.* FROM {{dedupe_ratings}} AS d
WHERE user_id IN (SELECT user_id FROM {{dedupe_ratings}} AS x GROUP BY user_id HAVING count(*) >= $min_user)
