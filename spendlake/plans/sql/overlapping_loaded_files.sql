WITH held AS (
  SELECT source_file_name AS f, date, platform, account, campaign, country, device, spend + 0.0 AS spend, clicks, impressions, conversions, COUNT(*) AS m
  FROM ad_facts GROUP BY ALL
),
files AS (SELECT source_file_name AS f, COUNT(*) AS n, MIN(load_date) AS first_load FROM ad_facts GROUP BY ALL),
pairs AS (
  SELECT a.f AS fa, b.f AS fb, SUM(LEAST(a.m, b.m)) AS shared
  FROM held a JOIN held b ON a.f < b.f
   AND a.date IS NOT DISTINCT FROM b.date AND a.platform IS NOT DISTINCT FROM b.platform AND a.account IS NOT DISTINCT FROM b.account
   AND a.campaign IS NOT DISTINCT FROM b.campaign AND a.country IS NOT DISTINCT FROM b.country AND a.device IS NOT DISTINCT FROM b.device
   AND a.spend IS NOT DISTINCT FROM b.spend AND a.clicks IS NOT DISTINCT FROM b.clicks AND a.impressions IS NOT DISTINCT FROM b.impressions
   AND a.conversions IS NOT DISTINCT FROM b.conversions
  GROUP BY ALL
)
SELECT CASE WHEN (x.first_load, x.f) < (y.first_load, y.f) THEN y.f ELSE x.f END AS file_name,
       CASE WHEN (x.first_load, x.f) < (y.first_load, y.f) THEN x.f ELSE y.f END AS earlier_file_name,
       CAST(shared AS BIGINT) AS shared_rows, shared / LEAST(x.n, y.n) AS share
FROM pairs JOIN files x ON x.f = fa JOIN files y ON y.f = fb
WHERE shared >= 0.1 * LEAST(x.n, y.n)
