SELECT dimension, value, COUNT(*) AS rows, CAST(SUM(spend) AS DOUBLE) AS spend FROM (
  SELECT 'platform' AS dimension, platform AS value, spend FROM ad_facts
  UNION ALL SELECT 'account', account, spend FROM ad_facts
  UNION ALL SELECT 'campaign', campaign, spend FROM ad_facts
  UNION ALL SELECT 'country', country, spend FROM ad_facts
  UNION ALL SELECT 'device', device, spend FROM ad_facts
) GROUP BY dimension, value
