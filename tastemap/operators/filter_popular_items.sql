-- params: min_user=50 min_item=110
SELECT a.* FROM {{filter_active_users}} AS a
WHERE item_id IN (SELECT item_id FROM {{filter_active_users}} AS x GROUP BY item_id HAVING count(*) >= $min_item)
