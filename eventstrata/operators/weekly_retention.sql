WITH active AS (SELECT DISTINCT user_name, CAST(date_trunc('week', event_ts AT TIME ZONE 'UTC') AS DATE) AS week
                FROM silver_page_load WHERE user_name IS NOT NULL AND event_ts IS NOT NULL),
cohorts AS (SELECT user_name, min(week) AS cohort_week FROM active GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS share
FROM active JOIN cohorts USING (user_name) JOIN sizes USING (cohort_week) GROUP BY 1, 2, 3
