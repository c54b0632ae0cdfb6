-- params: min_user=50 min_item=110 k=20
WITH r AS {{clean_ratings}}, nb AS {{item_neighbors}},
q AS (SELECT DISTINCT user_id, item_id FROM score_requests WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
s AS (
  SELECT q.user_id, q.item_id, sum(nb.sim * r.rating) AS num, sum(nb.sim) AS sim_sum, count(*) AS support
  FROM q JOIN nb ON nb.item_id = q.item_id
  JOIN r ON r.user_id = q.user_id AND r.item_id = nb.neighbor_id AND r.rating > 0
  GROUP BY q.user_id, q.item_id)
SELECT t.request_id, t.user_id, t.item_id, s.num / s.sim_sum AS score,
  CAST(CASE WHEN s.num IS NOT NULL THEN least(5, greatest(1, round_even(round(s.num / s.sim_sum, 6), 0))) END AS INTEGER) AS stars,
  CAST(coalesce(s.support, 0) AS INTEGER) AS support, s.sim_sum
FROM score_requests AS t LEFT JOIN s ON s.user_id = t.user_id AND s.item_id = t.item_id
