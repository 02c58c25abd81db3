WITH r AS (SELECT user_name, event_ts, page, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS date FROM silver_page_load
           WHERE event_ts IS NOT NULL AND user_name IS NOT NULL AND page IS NOT NULL),
s1 AS (SELECT user_name, date, min(event_ts) AS t FROM r WHERE page = '/home' GROUP BY 1, 2),
s2 AS (SELECT r.user_name, r.date, min(r.event_ts) AS t FROM r JOIN s1 USING (user_name, date)
       WHERE (r.page = '/products' OR starts_with(r.page, '/products/')) AND r.event_ts >= s1.t GROUP BY 1, 2),
s3 AS (SELECT r.user_name, r.date, min(r.event_ts) AS t FROM r JOIN s2 USING (user_name, date)
       WHERE r.page = '/cart' AND r.event_ts >= s2.t GROUP BY 1, 2),
s4 AS (SELECT r.user_name, r.date, min(r.event_ts) AS t FROM r JOIN s3 USING (user_name, date)
       WHERE r.page = '/checkout' AND r.event_ts >= s3.t GROUP BY 1, 2),
counts AS (
  SELECT date, 1 AS step, 'home' AS step_name, count(*) AS users FROM s1 GROUP BY 1
  UNION ALL SELECT s1.date, 2, 'products', count(s2.user_name) FROM s1 LEFT JOIN s2 USING (user_name, date) GROUP BY 1
  UNION ALL SELECT s1.date, 3, 'cart', count(s3.user_name) FROM s1 LEFT JOIN s3 USING (user_name, date) GROUP BY 1
  UNION ALL SELECT s1.date, 4, 'checkout', count(s4.user_name) FROM s1 LEFT JOIN s4 USING (user_name, date) GROUP BY 1)
SELECT date, CAST(step AS INTEGER) AS step, step_name, users FROM counts
