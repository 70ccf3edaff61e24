WITH snap AS (SELECT CAST(timezone('UTC', MAX(load_date)) AS DATE) AS today FROM ad_facts),
anchor AS (SELECT COALESCE(LEAST(MAX(f.date), (SELECT today FROM snap)), (SELECT today FROM snap)) AS a FROM ad_facts f),
b AS (SELECT a AS anchor, a - (30 - 1) AS cur_start, a - (2 * 30 - 1) AS prev_start, a - 30 AS prev_end FROM anchor),
s AS (
  SELECT
    CAST(SUM(CASE WHEN f.date >= b.cur_start THEN f.spend END) AS DOUBLE) AS spend_cur,
    CAST(SUM(CASE WHEN f.date >= b.cur_start THEN f.conversions END) AS DOUBLE) AS conv_cur,
    CAST(SUM(CASE WHEN f.date <= b.prev_end THEN f.spend END) AS DOUBLE) AS spend_prev,
    CAST(SUM(CASE WHEN f.date <= b.prev_end THEN f.conversions END) AS DOUBLE) AS conv_prev
  FROM ad_facts f, b
  WHERE f.date BETWEEN b.prev_start AND b.anchor
),
m AS (
  SELECT spend_cur, conv_cur, conv_cur * CAST(100.0 AS DOUBLE) AS rev_cur,
         CASE WHEN conv_cur > 0 THEN spend_cur / conv_cur END AS cac_cur,
         CASE WHEN spend_cur > 0 THEN conv_cur * CAST(100.0 AS DOUBLE) / spend_cur END AS roas_cur,
         spend_prev, conv_prev, conv_prev * CAST(100.0 AS DOUBLE) AS rev_prev,
         CASE WHEN conv_prev > 0 THEN spend_prev / conv_prev END AS cac_prev,
         CASE WHEN spend_prev > 0 THEN conv_prev * CAST(100.0 AS DOUBLE) / spend_prev END AS roas_prev
  FROM s
),
l AS (
  SELECT 1 AS k, 'spend' AS metric, spend_cur AS cur, spend_prev AS prev FROM m
  UNION ALL SELECT 2, 'conversions', conv_cur, conv_prev FROM m
  UNION ALL SELECT 3, 'revenue', rev_cur, rev_prev FROM m
  UNION ALL SELECT 4, 'CAC', cac_cur, cac_prev FROM m
  UNION ALL SELECT 5, 'ROAS', roas_cur, roas_prev FROM m
)
SELECT metric, cur AS current_value, prev AS previous_value,
       CASE WHEN prev <> 0 THEN (cur - prev) / prev END AS pct_change
FROM l ORDER BY k
