-- params: min_user=50 min_item=110 k=20 n=10
WITH r AS {{clean_ratings}}, nb AS {{item_neighbors}},
users AS (SELECT DISTINCT user_id FROM audience WHERE user_id IN (SELECT user_id FROM r)),
s AS (
  SELECT r.user_id, nb.item_id, sum(nb.sim * r.rating) AS num, sum(nb.sim) AS sim_sum, count(*) AS support
  FROM r JOIN users USING (user_id) JOIN nb ON nb.neighbor_id = r.item_id
  WHERE r.rating > 0 GROUP BY r.user_id, nb.item_id),
c AS (SELECT user_id, item_id, num / sim_sum AS score, support, sim_sum FROM s
      WHERE NOT EXISTS (SELECT 1 FROM r AS x WHERE x.user_id = s.user_id AND x.item_id = s.item_id AND x.rating <> 0)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id) AS rank FROM c)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score,
  CAST(CASE WHEN score IS NOT NULL THEN least(5, greatest(1, round_even(round(score, 6), 0))) END AS INTEGER) AS stars,
  CAST(support AS INTEGER) AS support, sim_sum
FROM ranked WHERE rank <= $n
