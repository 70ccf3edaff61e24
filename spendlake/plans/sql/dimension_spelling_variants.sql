WITH v AS (
  SELECT dimension, value, rows, lower(trim(value)) AS t, regexp_replace(value, '[^0-9]', '', 'g') AS digits
  FROM dimension_values WHERE trim(value) <> ''
),
variants AS (
  SELECT a.dimension, a.value, a.rows, b.value AS suggested, b.rows AS suggested_rows, levenshtein(a.t, b.t) AS edits
  FROM v a JOIN v b ON a.dimension = b.dimension AND a.digits = b.digits AND a.value <> b.value
  WHERE levenshtein(a.t, b.t) <= LEAST(2, LEAST(length(a.t), length(b.t)) // 5)
)
SELECT dimension, value, suggested, rows, CAST(edits AS INT) AS edits FROM variants
QUALIFY ROW_NUMBER() OVER (PARTITION BY dimension, value ORDER BY suggested_rows DESC, suggested) = 1
    AND (suggested_rows > rows OR suggested_rows = rows AND suggested < value)
