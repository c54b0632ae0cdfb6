-- params: min_user=50 min_item=110 k=20
WITH r AS {{clean_ratings}}, cc AS {{item_cosine_corated}},
mu AS (SELECT avg(rating) AS mu FROM r),
sims AS (SELECT item_id, neighbor_id AS j, sim FROM cc UNION ALL SELECT DISTINCT item_id, item_id AS j, 1.0 AS sim FROM r),
q AS (SELECT DISTINCT user_id, item_id FROM score_requests WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
x AS (
  SELECT q.user_id, q.item_id, r.rating, sims.sim,
    row_number() OVER (PARTITION BY q.user_id, q.item_id ORDER BY round(sims.sim, 9) DESC, r.item_id) AS rk
  FROM q JOIN r ON r.user_id = q.user_id JOIN sims ON sims.item_id = q.item_id AND sims.j = r.item_id
  WHERE sims.sim > 0),
s AS (SELECT user_id, item_id, sum(sim * rating) / sum(sim) AS score FROM x WHERE rk <= $k GROUP BY user_id, item_id)
SELECT t.request_id, t.user_id, t.item_id, CASE WHEN mu.mu IS NOT NULL THEN least(5.0, greatest(1.0, coalesce(s.score, mu.mu))) END AS score,
  s.score IS NULL AS fallback
FROM score_requests AS t CROSS JOIN mu LEFT JOIN s ON s.user_id = t.user_id AND s.item_id = t.item_id
