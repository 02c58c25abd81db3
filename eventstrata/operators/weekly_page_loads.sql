SELECT CAST(date_trunc('week', event_ts AT TIME ZONE 'UTC') AS TIMESTAMP) AS week_start, page,
       count(*) AS page_load_count,
       CAST(count(DISTINCT CAST(event_ts AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_with_loads
FROM silver_page_load GROUP BY 1, 2
