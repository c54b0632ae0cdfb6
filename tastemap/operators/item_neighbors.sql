-- params: min_user=50 min_item=110 k=20
SELECT item_id, CAST(rank AS INTEGER) AS rank, neighbor_id, sim FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(sim, 9) DESC, neighbor_id) AS rank
  FROM {{item_cosine}} AS c WHERE sim > 0
) AS t WHERE rank <= $k
