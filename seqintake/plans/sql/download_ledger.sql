WITH latest AS (
  SELECT lower(anon_sample_name) AS k, arg_max(CASE WHEN http_code < 400 THEN coalesce(CASE WHEN json_valid(body) THEN json_extract_string(body, '$[0].status') END, 'Unknown')
       WHEN http_code = 401 THEN 'Authorization required'
       WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.message') IS NOT NULL
         THEN replace(json_extract_string(body, '$.message'), '.', '')
       ELSE 'Unknown' END, (fetched_at, response_id)) AS status
  FROM status_responses GROUP BY lower(anon_sample_name)),
done AS (
  SELECT DISTINCT lower(anon_sample_name) AS k, file_type FROM transfer_log WHERE direction = 'download' AND ok
  UNION
  SELECT DISTINCT lower(m.anon_sample_name), t.file_type FROM mappings m
  CROSS JOIN (VALUES ('fasta', 'fasta.gz'), ('json', 'json'), ('bam', 'bam'), ('vcf', 'vcf')) t(file_type, ext)
  JOIN files f ON f.path = 'portal/' || lower(m.anon_sample_name) || '/' || lower(m.anon_sample_name) || '.' || t.ext
  WHERE m.anon_sample_name <> ''),
st AS (SELECT m.*, CASE WHEN m.anon_sample_name <> '' THEN l.status END AS status
       FROM mappings m LEFT JOIN latest l ON l.k = lower(m.anon_sample_name))
SELECT mapping_file, line_no, anon_sample_name, status, coalesce(status IN ('Unreleased', 'Released', 'Error') AND EXISTS (SELECT 1 FROM done d WHERE d.k = lower(st.anon_sample_name) AND d.file_type = 'fasta'), false) AS fasta_downloaded, coalesce(status IN ('Unreleased', 'Released', 'Error') AND EXISTS (SELECT 1 FROM done d WHERE d.k = lower(st.anon_sample_name) AND d.file_type = 'json'), false) AS json_downloaded, coalesce(status IN ('Unreleased', 'Released', 'Error') AND EXISTS (SELECT 1 FROM done d WHERE d.k = lower(st.anon_sample_name) AND d.file_type = 'bam'), false) AS bam_downloaded, coalesce(status IN ('Unreleased', 'Released', 'Error') AND EXISTS (SELECT 1 FROM done d WHERE d.k = lower(st.anon_sample_name) AND d.file_type = 'vcf'), false) AS vcf_downloaded FROM st
