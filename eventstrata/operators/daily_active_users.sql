SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS date, count(DISTINCT user_name) AS active_users,
       count(*) AS loads
FROM silver_page_load WHERE event_ts IS NOT NULL GROUP BY 1
