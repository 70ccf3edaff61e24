WITH snap AS (SELECT CAST(timezone('UTC', MAX(load_date)) AS DATE) AS today FROM ad_facts),
anchor AS (SELECT COALESCE(LEAST(MAX(f.date), (SELECT today FROM snap)), (SELECT today FROM snap)) AS a FROM ad_facts f),
g AS (
  SELECT platform, account, campaign, country, device,
         CAST(SUM(f.spend) AS DOUBLE) AS spend,
         CAST(SUM(f.conversions) AS DOUBLE) AS conv
  FROM ad_facts f, anchor
  WHERE f.date BETWEEN anchor.a - 29 AND anchor.a
  GROUP BY platform, account, campaign, country, device
)
SELECT platform, account, campaign, country, device, metric, value FROM (
  SELECT platform, account, campaign, country, device, 1 AS k, 'spend' AS metric, spend AS value FROM g
  UNION ALL SELECT platform, account, campaign, country, device, 2, 'conversions', conv FROM g
  UNION ALL SELECT platform, account, campaign, country, device, 3, 'revenue', conv * 100.0::DOUBLE FROM g
  UNION ALL SELECT platform, account, campaign, country, device, 4, 'CAC', CASE WHEN conv > 0 THEN spend / conv END FROM g
  UNION ALL SELECT platform, account, campaign, country, device, 5, 'ROAS', CASE WHEN spend > 0 THEN conv * 100.0::DOUBLE / spend END FROM g
) ORDER BY platform NULLS LAST, account NULLS LAST, campaign NULLS LAST, country NULLS LAST, device NULLS LAST, k
