WITH f AS (SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, count(*) AS lines FROM landed_lines GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, folder COLLATE "C") AS INTEGER) AS rank, folder, lines,
       lines / (SELECT count(*) FROM landed_lines) AS share
FROM f ORDER BY lines DESC, folder COLLATE "C" LIMIT 20
