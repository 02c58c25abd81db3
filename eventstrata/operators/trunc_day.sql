SELECT DISTINCT CAST(event_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_ts,
       CAST(date_trunc('day', event_ts AT TIME ZONE 'UTC') AS TIMESTAMP) AS day_start
FROM silver_page_load WHERE event_ts IS NOT NULL
