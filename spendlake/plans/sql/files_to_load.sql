SELECT file_name FROM landing_files
WHERE strpos(path, '/') = 0 AND lower(file_name) LIKE '%.csv'
  AND file_name NOT IN (SELECT source_file_name FROM ad_facts WHERE source_file_name IS NOT NULL)
