WITH snap AS (SELECT CAST(timezone('UTC', MAX(load_date)) AS DATE) AS today FROM ad_facts),
anchor AS (SELECT COALESCE(LEAST(MAX(f.date), (SELECT today FROM snap)), (SELECT today FROM snap)) AS a FROM ad_facts f),
s AS (
  SELECT f.platform,
    CAST(SUM(CASE WHEN f.date >= anchor.a - 29 THEN f.spend END) AS DOUBLE) AS spend_cur,
    CAST(SUM(CASE WHEN f.date >= anchor.a - 29 THEN f.conversions END) AS DOUBLE) AS conv_cur,
    CAST(SUM(CASE WHEN f.date <= anchor.a - 30 THEN f.spend END) AS DOUBLE) AS spend_prev,
    CAST(SUM(CASE WHEN f.date <= anchor.a - 30 THEN f.conversions END) AS DOUBLE) AS conv_prev
  FROM ad_facts f, anchor
  WHERE f.date BETWEEN anchor.a - 59 AND anchor.a
  GROUP BY f.platform
),
l AS (
  SELECT platform, 1 AS k, 'spend' AS metric, spend_cur AS cur, spend_prev AS prev FROM s
  UNION ALL SELECT platform, 2, 'conversions', conv_cur, conv_prev FROM s
  UNION ALL SELECT platform, 3, 'revenue', conv_cur * 100.0::DOUBLE, conv_prev * 100.0::DOUBLE FROM s
  UNION ALL SELECT platform, 4, 'CAC', CASE WHEN conv_cur > 0 THEN spend_cur / conv_cur END,
                                     CASE WHEN conv_prev > 0 THEN spend_prev / conv_prev END FROM s
  UNION ALL SELECT platform, 5, 'ROAS', CASE WHEN spend_cur > 0 THEN conv_cur * 100.0::DOUBLE / spend_cur END,
                                      CASE WHEN spend_prev > 0 THEN conv_prev * 100.0::DOUBLE / spend_prev END FROM s
)
SELECT platform, metric, cur AS current_value, prev AS previous_value,
       CASE WHEN prev <> 0 THEN (cur - prev) / prev END AS pct_change
FROM l ORDER BY platform NULLS LAST, k
