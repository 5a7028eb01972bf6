WITH latest AS (
  SELECT lower(anon_sample_name) AS k, arg_max(CASE WHEN http_code < 400 THEN coalesce(CASE WHEN json_valid(body) THEN json_extract_string(body, '$[0].status') END, 'Unknown')
       WHEN http_code = 401 THEN 'Authorization required'
       WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.message') IS NOT NULL
         THEN replace(json_extract_string(body, '$.message'), '.', '')
       ELSE 'Unknown' END, (fetched_at, response_id)) AS status
  FROM status_responses GROUP BY lower(anon_sample_name))
SELECT m.mapping_file, m.line_no, m.anon_sample_name, l.status
FROM mappings m LEFT JOIN latest l ON l.k = lower(m.anon_sample_name) AND m.anon_sample_name <> ''
