WITH r AS (SELECT user_name, event_ts, page FROM silver_page_load WHERE event_ts IS NOT NULL AND user_name IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY user_name ORDER BY event_ts)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_name ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS session_no FROM g)
SELECT user_name, CAST(session_no AS INTEGER) AS session_no,
       CAST(min(event_ts) AT TIME ZONE 'UTC' AS TIMESTAMP) AS session_start,
       CAST(max(event_ts) AT TIME ZONE 'UTC' AS TIMESTAMP) AS session_end,
       count(*) AS loads, count(DISTINCT page) AS distinct_pages
FROM n GROUP BY 1, 2
