WITH r AS (SELECT user_name, event_ts FROM silver_page_load WHERE event_ts IS NOT NULL AND user_name IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY user_name ORDER BY event_ts)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_name ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS session_no FROM g),
sessions AS (SELECT user_name, session_no, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS loads
             FROM n GROUP BY 1, 2)
SELECT CAST(session_start AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS sessions,
       count(DISTINCT user_name) AS users, avg(loads) AS avg_loads,
       avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS avg_duration_seconds
FROM sessions GROUP BY 1
