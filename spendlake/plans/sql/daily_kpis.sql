SELECT date,  spend, conv AS conversions, conv * 100.0::DOUBLE AS revenue,
       CASE WHEN conv > 0 THEN spend / conv END AS cac,
       CASE WHEN spend > 0 THEN conv * 100.0::DOUBLE / spend END AS roas
FROM (
  SELECT date,  CAST(SUM(spend) AS DOUBLE) AS spend, CAST(SUM(conversions) AS DOUBLE) AS conv
  FROM ad_facts WHERE date IS NOT NULL GROUP BY date 
)
