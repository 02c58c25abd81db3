WITH d AS (
  SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS date, page, count(*) AS loads
  FROM silver_page_load WHERE event_ts IS NOT NULL AND page IS NOT NULL GROUP BY 1, 2)
SELECT a.date, a.page, a.loads, coalesce(b.loads, 0) AS prev_loads, a.loads - coalesce(b.loads, 0) AS change
FROM d a LEFT JOIN d b ON a.page = b.page AND b.date = a.date - INTERVAL 1 DAY
