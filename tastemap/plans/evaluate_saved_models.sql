-- params: min_user=50 min_item=110
WITH u AS {{saved_model_user_metrics}}, e AS {{rmse}},
l AS (
  SELECT model_id, 'precision' AS metric, precision AS value FROM u UNION ALL
  SELECT model_id, 'recall', recall FROM u UNION ALL
  SELECT model_id, 'map', map FROM u UNION ALL
  SELECT model_id, 'ndcg', ndcg FROM u),
g AS (SELECT model_id, metric FROM factor_models CROSS JOIN (VALUES ('precision'), ('recall'), ('map'), ('ndcg')) AS n (metric))
SELECT model_id, metric, avg(value) AS value, count(value) AS n FROM g LEFT JOIN l USING (model_id, metric) GROUP BY model_id, metric
UNION ALL SELECT model_id, 'rmse_score', rmse_score, n_predicted FROM e
UNION ALL SELECT model_id, 'rmse_stars', rmse_stars, n_predicted FROM e
