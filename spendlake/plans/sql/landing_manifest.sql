SELECT file_name, path FROM landing_files
WHERE strpos(path, '/') = 0 AND lower(file_name) LIKE '%.csv'
