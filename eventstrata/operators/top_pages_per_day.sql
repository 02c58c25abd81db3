WITH d AS (
  SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS date, page, count(*) AS loads
  FROM silver_page_load WHERE event_ts IS NOT NULL AND page IS NOT NULL GROUP BY 1, 2),
r AS (SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY loads DESC, page COLLATE "C" ASC) AS INTEGER) AS rank, page, loads FROM d)
SELECT * FROM r WHERE rank <= 3
