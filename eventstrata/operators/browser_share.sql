SELECT browser, count(*) AS loads, count(*) / (SELECT count(*) FROM silver_page_load) AS share
FROM silver_page_load GROUP BY 1
