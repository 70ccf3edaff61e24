SELECT load_date, COUNT(DISTINCT source_file_name) AS files, COUNT(*) AS rows,
       CAST(SUM(spend) AS DOUBLE) AS spend
FROM ad_facts GROUP BY load_date
