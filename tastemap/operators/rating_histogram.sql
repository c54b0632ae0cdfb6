-- params: min_user=50 min_item=110
WITH vals AS (
  SELECT 'before' AS stage, rating FROM {{coerce_ratings}} AS c
  UNION ALL
  SELECT 'after' AS stage, rating FROM {{clean_ratings}} AS r
), binned AS (
  SELECT stage, CASE WHEN rating = 5.5 THEN 5
                     WHEN rating >= 0.5 AND rating < 5.5 THEN CAST(floor(rating + 0.5) AS INTEGER) END AS bin
  FROM vals
), bins AS (
  SELECT s.stage, b.bin FROM (VALUES ('before'), ('after')) AS s(stage), (VALUES (1), (2), (3), (4), (5)) AS b(bin)
)
SELECT bins.stage, bins.bin, CAST(count(binned.bin) AS BIGINT) AS n
FROM bins LEFT JOIN binned ON bins.stage = binned.stage AND bins.bin = binned.bin
GROUP BY bins.stage, bins.bin
