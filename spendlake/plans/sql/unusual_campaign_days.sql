WITH daily AS (
  SELECT campaign, date, COALESCE(SUM(spend), 0) AS spend FROM ad_facts
  WHERE campaign IS NOT NULL AND date <= CAST(timezone('UTC', load_date) AS DATE) GROUP BY ALL
),
usual AS (
  SELECT campaign, isodow(date) AS weekday, COUNT(*) AS n, MEDIAN(spend) AS usual_spend FROM daily GROUP BY ALL
),
typical AS (
  SELECT campaign, isodow(date) AS weekday, MEDIAN(ABS(spend - usual_spend)) AS typical_deviation
  FROM daily d JOIN usual u USING (campaign) WHERE u.weekday = isodow(d.date) GROUP BY ALL
),
calendar AS (
  SELECT campaign, CAST(UNNEST(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS date FROM daily GROUP BY campaign
)
SELECT c.campaign, c.date, COALESCE(d.spend, 0) AS spend, usual_spend, typical_deviation
FROM calendar c LEFT JOIN daily d USING (campaign, date)
JOIN usual u ON u.campaign = c.campaign AND u.weekday = isodow(c.date) JOIN typical t ON t.campaign = c.campaign AND t.weekday = u.weekday
WHERE n >= 8 AND typical_deviation >= 0.001 AND ABS(COALESCE(d.spend, 0) - usual_spend) > 5 * typical_deviation
