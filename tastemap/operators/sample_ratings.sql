-- params: min_user=50 min_item=110 fraction=0.5 seed=42
SELECT user_id, item_id, rating, ts FROM (
  SELECT *, row_number() OVER (ORDER BY md5('$seed' || '|' || user_id || '|' || item_id), user_id, item_id) AS pos,
         count(*) OVER () AS n
  FROM {{filter_popular_items}} AS p
) AS s
WHERE pos <= round_even($fraction * n, 0)
