SELECT column_name, null_rows, (SELECT count(*) FROM silver_page_load) AS total_rows FROM (
  SELECT 'event_name' AS column_name, count(*) FILTER (WHERE event_name IS NULL) AS null_rows FROM silver_page_load
  UNION ALL SELECT 'event_version', count(*) FILTER (WHERE event_version IS NULL) FROM silver_page_load
  UNION ALL SELECT 'event_ts', count(*) FILTER (WHERE event_ts IS NULL) FROM silver_page_load
  UNION ALL SELECT 'page', count(*) FILTER (WHERE page IS NULL) FROM silver_page_load
  UNION ALL SELECT 'user_name', count(*) FILTER (WHERE user_name IS NULL) FROM silver_page_load
  UNION ALL SELECT 'browser', count(*) FILTER (WHERE browser IS NULL) FROM silver_page_load)
