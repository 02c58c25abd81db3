SELECT CAST(date AT TIME ZONE 'UTC' AS TIMESTAMP) AS date, page, CAST(sum(page_load_count) AS BIGINT) AS value
FROM gold_page_loads GROUP BY 1, 2
