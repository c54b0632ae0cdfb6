-- params: min_user=50 min_item=110
SELECT user_id, item_id, rating, ts FROM {{filter_popular_items}} AS p
