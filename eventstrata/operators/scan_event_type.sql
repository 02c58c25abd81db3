SELECT path, line_no,
       CAST(regexp_extract(path, '^(.*)/([^/]+)/([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 3) AS INTEGER) AS year,
       CAST(regexp_extract(path, '^(.*)/([^/]+)/([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 4) AS INTEGER) AS month,
       CAST(regexp_extract(path, '^(.*)/([^/]+)/([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 5) AS INTEGER) AS day,
       json_extract_string(line, '$.metadata.timestamp') AS event_time,
       CASE WHEN json_type(line, '$.payload.page') = 'VARCHAR' THEN json_extract_string(line, '$.payload.page') END AS page,
       CASE WHEN json_type(line, '$.payload.element') = 'VARCHAR' THEN json_extract_string(line, '$.payload.element') END AS element,
       CASE WHEN json_type(line, '$.payload.user_name') = 'VARCHAR' THEN json_extract_string(line, '$.payload.user_name') END AS user_name
FROM landed_lines WHERE starts_with(path, 'click/v1/')
