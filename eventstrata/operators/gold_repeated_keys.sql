SELECT CAST(date AT TIME ZONE 'UTC' AS TIMESTAMP) AS date, page, count(*) AS rows,
       count(DISTINCT page_load_count) AS distinct_counts,
       min(page_load_count) AS min_count, max(page_load_count) AS max_count
FROM gold_page_loads GROUP BY 1, 2 HAVING count(*) >= 2
