SELECT country, platform, CAST(SUM(spend) AS DOUBLE) AS spend,
       CAST(SUM(conversions) AS BIGINT) AS conversions
FROM ad_facts GROUP BY country, platform
