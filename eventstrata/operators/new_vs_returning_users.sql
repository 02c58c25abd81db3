WITH r AS (SELECT user_name, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS date FROM silver_page_load
           WHERE user_name IS NOT NULL AND event_ts IS NOT NULL),
f AS (SELECT user_name, min(date) AS first_date FROM r GROUP BY 1),
a AS (SELECT DISTINCT user_name, date FROM r)
SELECT a.date, count(*) FILTER (WHERE a.date = f.first_date) AS new_users,
       count(*) FILTER (WHERE a.date <> f.first_date) AS returning_users
FROM a JOIN f USING (user_name) GROUP BY 1
