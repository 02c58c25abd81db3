SELECT metadata.name AS name, metadata.version AS version, metadata.timestamp AS timestamp,
       payload.page AS page, payload.user_name AS user_name, payload.browser AS browser, count(*) AS copies
FROM bronze_page_load GROUP BY ALL HAVING count(*) >= 2
