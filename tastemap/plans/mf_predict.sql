-- params:
WITH uf AS (SELECT DISTINCT model_id, user_id, factors FROM user_factors),
itf AS (SELECT DISTINCT model_id, item_id, factors FROM item_factors),
s AS (
  SELECT q.request_id, m.model_id, q.user_id, q.item_id, list_dot_product(uf.factors, itf.factors) AS score
  FROM score_requests AS q CROSS JOIN (SELECT model_id FROM factor_models WHERE kind = 'plain') AS m
  LEFT JOIN uf ON uf.model_id = m.model_id AND uf.user_id = q.user_id
  LEFT JOIN itf ON itf.model_id = m.model_id AND itf.item_id = q.item_id)
SELECT request_id, model_id, user_id, item_id, score,
  CAST(CASE WHEN score IS NOT NULL THEN least(5, greatest(1, round_even(round(score, 6), 0))) END AS INTEGER) AS stars
FROM s
