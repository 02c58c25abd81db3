WITH r AS (SELECT * FROM silver_page_load WHERE user_name IS NOT NULL AND event_ts IS NOT NULL),
f AS (SELECT user_name, min(event_ts) AS first_seen FROM r GROUP BY 1)
SELECT r.user_name, CAST(min(r.event_ts) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_seen,
       CAST(max(r.event_ts) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_seen, count(*) AS loads,
       count(DISTINCT CAST(r.event_ts AT TIME ZONE 'UTC' AS DATE)) AS active_days,
       min(CASE WHEN r.event_ts = f.first_seen THEN r.page COLLATE "C" END) AS first_page
FROM r JOIN f USING (user_name) GROUP BY 1
