-- Days on which a campaign's spend of 30 days begins to exceed its revenue, judged by what was loaded by the end of each day.
WITH rows AS (
    SELECT coalesce('=' || campaign, '') AS name, epoch_ms(load_date) // 86400000 AS loaded, date - DATE '1970-01-01' AS day, spend, conversions
    FROM ad_facts
), days AS (
    SELECT unnest(range(min(loaded), max(loaded))) AS judged FROM rows
), sums AS (
    SELECT name, loaded, day, sum(spend) AS spend, sum(conversions) AS conversions FROM rows GROUP BY ALL
), judged AS (
    SELECT name, judged, coalesce(sum(spend), 0) AS spend, 100.0 * coalesce(sum(conversions), 0)::DOUBLE AS revenue
    FROM days JOIN sums ON loaded <= judged AND day BETWEEN judged - 29 AND judged
    GROUP BY name, judged
), bad AS (
    SELECT * FROM judged WHERE spend > greatest(revenue, 0) + 0.005
)
SELECT DATE '1970-01-01' + judged::INTEGER AS alert_date, CASE WHEN name <> '' THEN name[2:] END AS campaign, spend, revenue
FROM bad
WHERE NOT EXISTS (SELECT 1 FROM bad AS before WHERE before.name = bad.name AND before.judged = bad.judged - 1)
