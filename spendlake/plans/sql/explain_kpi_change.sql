WITH snap AS (SELECT CAST(timezone('UTC', MAX(load_date)) AS DATE) AS today FROM ad_facts),
anchor AS (SELECT LEAST(MAX(date), (SELECT today FROM snap)) AS a FROM ad_facts),
w AS (
  SELECT f.*, f.date > a - 30 AS cur FROM ad_facts f, anchor WHERE f.date BETWEEN a - 59 AND a
),
t AS (
  SELECT SUM(spend) FILTER (cur) AS s1, SUM(spend) FILTER (NOT cur) AS s0,
         SUM(conversions) FILTER (cur)::DOUBLE AS c1, SUM(conversions) FILTER (NOT cur)::DOUBLE AS c0 FROM w
),
segments AS (
  SELECT GROUPING(platform, account, campaign, country, device) AS g, platform, account, campaign, country, device, COUNT(*) AS n,
         COALESCE(SUM(spend) FILTER (cur), 0) AS s1, COALESCE(SUM(spend) FILTER (NOT cur), 0) AS s0,
         COALESCE(SUM(conversions) FILTER (cur), 0)::DOUBLE AS c1, COALESCE(SUM(conversions) FILTER (NOT cur), 0)::DOUBLE AS c0
  FROM w GROUP BY CUBE (platform, account, campaign, country, device)
),
keyed AS (
  SELECT *, list_filter([CASE WHEN g & 16 = 0 THEN {'i': 1, 'd': 'platform', 'v': platform} END, CASE WHEN g & 8 = 0 THEN {'i': 2, 'd': 'account', 'v': account} END,
                         CASE WHEN g & 4 = 0 THEN {'i': 3, 'd': 'campaign', 'v': campaign} END, CASE WHEN g & 2 = 0 THEN {'i': 4, 'd': 'country', 'v': country} END,
                         CASE WHEN g & 1 = 0 THEN {'i': 5, 'd': 'device', 'v': device} END], lambda x: x IS NOT NULL) AS used
  FROM segments WHERE g < 31
),
shorter AS (
  SELECT k.used, UNNEST(list_transform(k.used, lambda x: list_filter(k.used, lambda y: y.i <> x.i))) AS parent, k.n FROM keyed k WHERE len(k.used) > 1
),
redundant AS (
  SELECT DISTINCT s.used FROM shorter s JOIN keyed p ON CAST(s.parent AS VARCHAR) = CAST(p.used AS VARCHAR) AND s.n = p.n
),
parts AS (
  SELECT 'CAC' AS metric, used, (k.s1 - t.s0 / t.c0 * k.c1) / t.c1 - (k.s0 - t.s0 / t.c0 * k.c0) / t.c0 AS contribution
  FROM keyed k, t WHERE t.c1 > 0 AND t.c0 > 0
  UNION ALL
  SELECT 'ROAS', used, (100 * k.c1 - 100 * t.c0 / t.s0 * k.s1) / t.s1 - (100 * k.c0 - 100 * t.c0 / t.s0 * k.s0) / t.s0
  FROM keyed k, t WHERE t.s1 > 0 AND t.s0 > 0
),
kept AS (
  SELECT metric, used, contribution,
         RANK() OVER (PARTITION BY metric, len(used) ORDER BY ROUND(ABS(contribution), 9) DESC) AS rank
  FROM parts WHERE CAST(used AS VARCHAR) NOT IN (SELECT CAST(used AS VARCHAR) FROM redundant)
)
SELECT metric, list_transform(used, lambda x: x.d) AS dimensions, list_transform(used, lambda x: x.v) AS values, contribution, CAST(rank AS INT) AS rank
FROM kept WHERE rank <= 10
