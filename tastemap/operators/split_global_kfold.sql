-- params: min_user=50 min_item=110 n=5 seed=42
WITH p AS (
  SELECT *, row_number() OVER (ORDER BY md5('$seed' || '|' || user_id || '|' || item_id), user_id, item_id) - 1 AS pos,
         count(*) OVER () AS m
  FROM {{clean_ratings}} AS r
)
SELECT user_id, item_id, rating, ts,
  CAST(CASE WHEN pos < (m % $n) * (m // $n + 1) THEN pos // (m // $n + 1)
            ELSE (m % $n) + (pos - (m % $n) * (m // $n + 1)) // greatest(m // $n, 1) END AS INTEGER) AS fold
FROM p
