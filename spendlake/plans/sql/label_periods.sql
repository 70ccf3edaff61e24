WITH snap AS (SELECT CAST(timezone('UTC', MAX(load_date)) AS DATE) AS today FROM ad_facts),
anchor AS (SELECT COALESCE(LEAST(MAX(f.date), (SELECT today FROM snap)), (SELECT today FROM snap)) AS a FROM ad_facts f)
SELECT f.*, CASE WHEN f.date >= anchor.a - 29 THEN 'last_30' ELSE 'prior_30' END AS win
FROM ad_facts f, anchor
WHERE f.date BETWEEN anchor.a - 59 AND anchor.a
