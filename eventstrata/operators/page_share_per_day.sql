WITH d AS (
  SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS date, page, count(*) AS loads
  FROM silver_page_load WHERE event_ts IS NOT NULL GROUP BY 1, 2)
SELECT date, page, loads, sum(loads) OVER (PARTITION BY date) AS day_loads,
       loads / sum(loads) OVER (PARTITION BY date) AS share
FROM d
