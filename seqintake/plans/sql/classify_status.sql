SELECT response_id, CASE WHEN http_code < 400 THEN coalesce(CASE WHEN json_valid(body) THEN json_extract_string(body, '$[0].status') END, 'Unknown')
       WHEN http_code = 401 THEN 'Authorization required'
       WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.message') IS NOT NULL
         THEN replace(json_extract_string(body, '$.message'), '.', '')
       ELSE 'Unknown' END AS status FROM status_responses
