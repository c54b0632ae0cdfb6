-- params:
SELECT m.model_id, m.kind, m.mu, 'user' AS side, u.user_id AS id, u.factors, u.bias
FROM (SELECT DISTINCT * FROM user_factors) AS u JOIN factor_models AS m USING (model_id)
UNION ALL
SELECT m.model_id, m.kind, m.mu, 'item' AS side, i.item_id AS id, i.factors, i.bias
FROM (SELECT DISTINCT * FROM item_factors) AS i JOIN factor_models AS m USING (model_id)
