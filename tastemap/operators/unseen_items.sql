-- params: min_user=50 min_item=110
WITH r AS {{clean_ratings}},
aud AS (SELECT DISTINCT user_id FROM audience WHERE user_id IS NOT NULL),
cat AS (SELECT DISTINCT item_id FROM r)
SELECT aud.user_id, cat.item_id FROM aud, cat
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = aud.user_id AND r.item_id = cat.item_id)
