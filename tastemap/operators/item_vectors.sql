-- params: min_user=50 min_item=110
SELECT item_id,
  CAST(count(*) FILTER (WHERE rating > 0) AS BIGINT) AS n_raters,
  coalesce(sqrt(sum(rating * rating) FILTER (WHERE rating > 0)), 0.0) AS norm,
  coalesce(list(user_id ORDER BY user_id) FILTER (WHERE rating > 0), []) AS users,
  coalesce(list(rating ORDER BY user_id) FILTER (WHERE rating > 0), []) AS ratings
FROM {{clean_ratings}} AS r
GROUP BY item_id
