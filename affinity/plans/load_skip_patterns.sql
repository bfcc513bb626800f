SELECT pattern, count(*) AS n_lines, count(DISTINCT file_name) AS n_files
FROM skip_patterns GROUP BY pattern
