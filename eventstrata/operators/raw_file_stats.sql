WITH f AS (SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, count(*) AS lines,
                  sum(octet_length(encode(line))) + count(*) - 1 AS bytes
           FROM landed_lines GROUP BY 1, 2)
SELECT folder, count(*) AS files, CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(bytes) AS BIGINT) AS bytes,
       CAST(max(lines) AS INTEGER) AS max_lines_per_file
FROM f GROUP BY 1
