-- params:
SELECT batch_id, line_no, rating,
  CAST(least(5, greatest(1, round_even(rating, 0))) AS INTEGER) AS stars
FROM {{coerce_ratings}} AS c
