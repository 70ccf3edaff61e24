WITH snap AS (SELECT CAST(timezone('UTC', MAX(load_date)) AS DATE) AS today FROM ad_facts),
anchor AS (SELECT COALESCE(LEAST(MAX(f.date), (SELECT today FROM snap)), (SELECT today FROM snap)) AS a FROM ad_facts f),
b AS (SELECT a AS anchor, a - 29 AS cur_start, a - 59 AS prev_start, a - 30 AS prev_end FROM anchor),
s AS (
  SELECT
    CAST(SUM(CASE WHEN f.date >= b.cur_start THEN f.spend END) AS DOUBLE) AS spend_cur,
    CAST(SUM(CASE WHEN f.date >= b.cur_start THEN f.conversions END) AS DOUBLE) AS conv_cur,
    CAST(SUM(CASE WHEN f.date <= b.prev_end THEN f.spend END) AS DOUBLE) AS spend_prev,
    CAST(SUM(CASE WHEN f.date <= b.prev_end THEN f.conversions END) AS DOUBLE) AS conv_prev
  FROM ad_facts f, b
  WHERE f.date BETWEEN b.prev_start AND b.anchor
)
SELECT spend_cur AS spend_last_30, spend_prev AS spend_prior_30,
       conv_cur AS conv_last_30, conv_prev AS conv_prior_30,
       conv_cur * 100.0::DOUBLE AS revenue_last_30, conv_prev * 100.0::DOUBLE AS revenue_prior_30,
       CASE WHEN conv_cur > 0 THEN spend_cur / conv_cur END AS cac_last_30,
       CASE WHEN conv_prev > 0 THEN spend_prev / conv_prev END AS cac_prior_30,
       CASE WHEN spend_cur > 0 THEN conv_cur * 100.0::DOUBLE / spend_cur END AS roas_last_30,
       CASE WHEN spend_prev > 0 THEN conv_prev * 100.0::DOUBLE / spend_prev END AS roas_prior_30
FROM s
