-- params: min_user=50 min_item=110
WITH r AS {{clean_ratings}}
SELECT a.item_id, b.item_id AS neighbor_id,
  CASE WHEN sqrt(sum(a.rating * a.rating) * sum(b.rating * b.rating)) > 0
       THEN sum(a.rating * b.rating) / sqrt(sum(a.rating * a.rating) * sum(b.rating * b.rating)) ELSE 0.0 END AS sim
FROM r AS a JOIN r AS b ON a.user_id = b.user_id AND a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id
