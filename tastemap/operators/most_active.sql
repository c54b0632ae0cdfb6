-- params: min_user=50 min_item=110
SELECT kind, rank, id, n FROM (
  SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY n DESC, id) AS INTEGER) AS rank, id, n
  FROM {{activity_counts}} AS a
) AS t WHERE rank <= 5
