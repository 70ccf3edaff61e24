SELECT source_file_name, COUNT(*) AS rows, MIN(load_date) AS first_load, MAX(load_date) AS last_load,
       MIN(date) AS first_date, MAX(date) AS last_date
FROM ad_facts GROUP BY source_file_name
