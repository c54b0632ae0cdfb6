-- params:
-- A number: optional sign, digits with optional fraction (or a fraction alone), optional exponent.
SELECT batch_id, line_no, user_id, item_id,
  TRY_CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE) AS rating,
  CASE
    WHEN regexp_matches(ts, '^\s*[+-]?[0-9]+\s*$')
      AND TRY_CAST(regexp_replace(ts, '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL
      THEN TRY_CAST(regexp_replace(ts, '^\s+|\s+$', '', 'g') AS BIGINT)
    WHEN regexp_matches(ts, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
      THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(ts, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT)
  END AS ts
FROM {{drop_incomplete}} AS d
WHERE regexp_matches(rating, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
  AND isfinite(TRY_CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE))
