SELECT event_name, event_version, CAST(event_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_ts, page, user_name, browser
FROM silver_page_load WHERE page = '/home'
