-- params: min_user=50 min_item=110 k=20 n=10
WITH d AS (SELECT user_id, item_id FROM {{dedupe_ratings}}),
people AS (SELECT DISTINCT user_id FROM audience WHERE user_id IS NOT NULL),
personal AS (SELECT user_id, rank, item_id, score FROM {{knn_recommend}}),
popular AS (SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS place FROM d GROUP BY item_id),
rest AS (
  SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY place) + (SELECT count(*) FROM personal p WHERE p.user_id = people.user_id) AS rank
  FROM people CROSS JOIN popular
  WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.user_id = people.user_id AND d.item_id = popular.item_id)
    AND NOT EXISTS (SELECT 1 FROM personal p WHERE p.user_id = people.user_id AND p.item_id = popular.item_id)
)
SELECT user_id, rank, item_id, 'personal' AS source, score FROM personal
UNION ALL
SELECT user_id, rank, item_id, 'popular' AS source, NULL AS score FROM rest WHERE rank <= $n
