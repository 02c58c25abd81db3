WITH d AS (
  SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS date, page, count(*) AS loads
  FROM silver_page_load WHERE event_ts IS NOT NULL AND page IS NOT NULL GROUP BY 1, 2),
w AS (
  SELECT date, page, loads,
         coalesce(sum(loads) OVER prior, 0) / 7.0 AS mean_7d,
         coalesce(sum(loads * loads) OVER prior, 0) / 7.0 AS mean_sq,
         min(date) OVER (PARTITION BY page) AS first_date
  FROM d WINDOW prior AS (PARTITION BY page ORDER BY date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)),
s AS (SELECT date, page, loads, mean_7d, sqrt(greatest(mean_sq - mean_7d * mean_7d, 0)) AS std_7d
      FROM w WHERE date - first_date >= 7)
SELECT date, page, loads, mean_7d, std_7d, (loads - mean_7d) / std_7d AS z
FROM s WHERE std_7d > 0 AND abs(loads - mean_7d) > 3 * std_7d
