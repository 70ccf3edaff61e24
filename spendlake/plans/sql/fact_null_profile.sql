SELECT column_name, rows, rows - present AS nulls FROM (
  SELECT COUNT(*) AS rows,
         COUNT(date) AS date, COUNT(platform) AS platform, COUNT(account) AS account,
         COUNT(campaign) AS campaign, COUNT(country) AS country, COUNT(device) AS device,
         COUNT(spend) AS spend, COUNT(clicks) AS clicks, COUNT(impressions) AS impressions,
         COUNT(conversions) AS conversions, COUNT(load_date) AS load_date,
         COUNT(source_file_name) AS source_file_name
  FROM ad_facts
) UNPIVOT (present FOR column_name IN (date, platform, account, campaign, country, device, spend, clicks,
                                       impressions, conversions, load_date, source_file_name))
