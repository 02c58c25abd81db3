SELECT line, count(*) AS copies, count(DISTINCT path) AS files,
       count(DISTINCT regexp_extract(path, '^(.*)/[^/]*$', 1)) AS folders
FROM landed_lines GROUP BY 1 HAVING count(*) >= 2
