-- params: min_user=50 min_item=110 k=10
WITH f AS {{split_global_kfold}},
test AS (SELECT user_id, item_id, rating FROM f WHERE fold = 0),
train AS (SELECT user_id, item_id FROM f WHERE fold <> 0),
tu AS (SELECT DISTINCT user_id FROM test),
uf AS (SELECT DISTINCT model_id, user_id, factors, bias FROM user_factors),
itf AS (SELECT DISTINCT model_id, item_id, factors, bias FROM item_factors),
s AS (
  SELECT uf.model_id, uf.user_id, itf.item_id,
    CASE WHEN m.kind = 'plain' THEN list_dot_product(uf.factors, itf.factors)
         ELSE m.mu + uf.bias + itf.bias + list_dot_product(uf.factors, itf.factors) END AS score
  FROM uf JOIN tu USING (user_id) JOIN factor_models AS m USING (model_id)
  JOIN itf ON itf.model_id = uf.model_id
  WHERE NOT EXISTS (SELECT 1 FROM train AS t WHERE t.user_id = uf.user_id AND t.item_id = itf.item_id)),
lists AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_id, user_id ORDER BY round(score, 6) DESC, item_id) AS rank FROM s) AS x WHERE rank <= $k),
units AS (SELECT m.model_id, tu.user_id FROM factor_models AS m, tu),
rel AS (SELECT user_id, count(*) AS n_rel FROM test GROUP BY user_id),
hits AS (SELECT l.model_id, l.user_id, l.rank, row_number() OVER (PARTITION BY l.model_id, l.user_id ORDER BY l.rank) AS h
         FROM lists AS l JOIN test AS t ON t.user_id = l.user_id AND t.item_id = l.item_id),
agg AS (SELECT model_id, user_id, count(*) AS hits, sum(h / rank) AS ap, sum(1 / log2(rank + 1)) AS dcg FROM hits GROUP BY model_id, user_id)
SELECT units.model_id, units.user_id,
  coalesce(agg.hits, 0) / $k AS precision,
  coalesce(agg.hits, 0) / rel.n_rel AS recall,
  coalesce(agg.ap, 0) / least(rel.n_rel, $k) AS map,
  coalesce(agg.dcg, 0) / list_sum(list_transform(range(1, least(rel.n_rel, $k) + 1), lambda x: 1 / log2(x + 1))) AS ndcg
FROM units JOIN rel USING (user_id) LEFT JOIN agg ON agg.model_id = units.model_id AND agg.user_id = units.user_id
