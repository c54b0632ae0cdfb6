-- params:
SELECT batch_id, line_no,
  CASE WHEN user_id IS NULL THEN 'missing_user'
       WHEN item_id IS NULL THEN 'missing_item'
       WHEN rating IS NULL THEN 'missing_rating'
       ELSE 'bad_rating' END AS reason,
  user_id, item_id, rating, ts
FROM {{read_ratings}} AS l
WHERE user_id IS NULL OR item_id IS NULL OR rating IS NULL
   OR NOT regexp_matches(rating, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
   OR NOT isfinite(TRY_CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE))
