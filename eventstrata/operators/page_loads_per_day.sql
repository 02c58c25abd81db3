SELECT CAST(date_trunc('day', event_ts AT TIME ZONE 'UTC') AS TIMESTAMP) AS date, page,
       CAST(count(*) AS INTEGER) AS page_load_count
FROM silver_page_load GROUP BY 1, 2
