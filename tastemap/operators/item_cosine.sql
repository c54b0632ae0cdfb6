-- params: min_user=50 min_item=110
WITH r AS {{clean_ratings}},
p AS (SELECT user_id, item_id, rating FROM r WHERE rating > 0),
n AS (SELECT item_id, sqrt(sum(rating * rating)) AS norm FROM p GROUP BY item_id)
SELECT a.item_id, b.item_id AS neighbor_id, least(sum(a.rating * b.rating) / (na.norm * nb.norm), 1.0) AS sim
FROM p AS a
JOIN p AS b ON a.user_id = b.user_id AND a.item_id <> b.item_id
JOIN n AS na ON na.item_id = a.item_id
JOIN n AS nb ON nb.item_id = b.item_id
GROUP BY a.item_id, b.item_id, na.norm, nb.norm
