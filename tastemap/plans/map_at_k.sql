-- params: min_user=50 min_item=110
SELECT model_id, user_id, CAST(map AS DOUBLE) AS value FROM {{saved_model_user_metrics}} AS u
