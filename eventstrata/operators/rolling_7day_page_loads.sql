WITH d AS (
  SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS date, page, count(*) AS loads
  FROM silver_page_load WHERE event_ts IS NOT NULL AND page IS NOT NULL GROUP BY 1, 2)
SELECT a.date, a.page, a.loads, CAST(sum(b.loads) AS BIGINT) AS loads_7d
FROM d a JOIN d b ON a.page = b.page AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
GROUP BY 1, 2, 3
