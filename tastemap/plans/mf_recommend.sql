-- params: min_user=50 min_item=110 n=10
WITH r AS {{clean_ratings}},
aud AS (SELECT DISTINCT user_id FROM audience WHERE user_id IS NOT NULL),
uf AS (SELECT DISTINCT model_id, user_id, factors, bias FROM user_factors),
itf AS (SELECT DISTINCT model_id, item_id, factors, bias FROM item_factors),
s AS (
  SELECT uf.model_id, uf.user_id, itf.item_id,
    CASE WHEN m.kind = 'plain' THEN list_dot_product(uf.factors, itf.factors)
         ELSE m.mu + uf.bias + itf.bias + list_dot_product(uf.factors, itf.factors) END AS score
  FROM uf JOIN aud USING (user_id) JOIN factor_models AS m USING (model_id)
  JOIN itf ON itf.model_id = uf.model_id
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = uf.user_id AND r.item_id = itf.item_id))
SELECT model_id, user_id, CAST(rank AS INTEGER) AS rank, item_id, score,
  CAST(CASE WHEN score IS NOT NULL THEN least(5, greatest(1, round_even(round(score, 6), 0))) END AS INTEGER) AS stars
FROM (SELECT *, row_number() OVER (PARTITION BY model_id, user_id ORDER BY round(score, 6) DESC, item_id) AS rank FROM s) AS t
WHERE rank <= $n
