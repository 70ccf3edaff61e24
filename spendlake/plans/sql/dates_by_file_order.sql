WITH parts AS (
  SELECT path, line_no, date AS date_text, regexp_extract(trim(date, E' \t\n\r '), '^(\d{1,2})/(\d{1,2})/(\d{4})$', ['x', 'y', 'year']) AS p FROM landing_rows
),
readings AS (
  SELECT path, line_no, date_text, p.year <> '' AS slash, TRY_CAST(p.year || '-' || lpad(p.x, 2, '0') || '-' || lpad(p.y, 2, '0') AS DATE) AS month_first,
         TRY_CAST(p.year || '-' || lpad(p.y, 2, '0') || '-' || lpad(p.x, 2, '0') AS DATE) AS day_first FROM parts
),
orders AS (
  SELECT path, COUNT(*) FILTER (day_first IS NOT NULL AND month_first IS NULL) > COUNT(*) FILTER (month_first IS NOT NULL AND day_first IS NULL) AS day_order
  FROM readings GROUP BY path
)
SELECT path, line_no, date_text, day_order AS day_first,
       CASE WHEN day_order THEN COALESCE(day_first, month_first) ELSE COALESCE(month_first, day_first) END AS date
FROM readings JOIN orders USING (path) WHERE slash
