WITH r AS (SELECT user_name, event_ts, page FROM silver_page_load
           WHERE event_ts IS NOT NULL AND user_name IS NOT NULL AND page IS NOT NULL),
p AS (SELECT lag(page) OVER w AS from_page, page AS to_page, event_ts - lag(event_ts) OVER w AS gap
      FROM r WINDOW w AS (PARTITION BY user_name ORDER BY event_ts, page COLLATE "C"))
SELECT from_page, to_page, count(*) AS transitions FROM p
WHERE from_page IS NOT NULL AND gap <= INTERVAL 30 MINUTE GROUP BY 1, 2
