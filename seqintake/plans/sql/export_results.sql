WITH plan AS (
WITH latest AS (
  SELECT lower(anon_sample_name) AS k, arg_max(CASE WHEN http_code < 400 THEN coalesce(CASE WHEN json_valid(body) THEN json_extract_string(body, '$[0].status') END, 'Unknown')
       WHEN http_code = 401 THEN 'Authorization required'
       WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.message') IS NOT NULL
         THEN replace(json_extract_string(body, '$.message'), '.', '')
       ELSE 'Unknown' END, (fetched_at, response_id)) AS status
  FROM status_responses GROUP BY lower(anon_sample_name)),
s AS (SELECT DISTINCT lower(anon_sample_name) AS k FROM mappings WHERE anon_sample_name <> ''),
done AS (SELECT DISTINCT lower(anon_sample_name) AS k, file_type FROM transfer_log WHERE direction = 'download' AND ok)
SELECT s.k AS anon_sample_name, t.file_type, l.status
FROM s JOIN latest l USING (k) CROSS JOIN (VALUES ('fasta'), ('json'), ('bam'), ('vcf')) t(file_type)
WHERE l.status IN ('Unreleased', 'Released', 'Error')
  AND NOT EXISTS (SELECT 1 FROM done d WHERE d.k = s.k AND d.file_type = t.file_type)
),
names AS (
  SELECT lower(anon_sample_name) AS k,
    min(CASE WHEN local_sample_name <> '' THEN local_sample_name END) AS local_name,
    min(anon_sample_name) AS stored_name
  FROM mappings WHERE anon_sample_name <> '' GROUP BY lower(anon_sample_name)),
planned AS (
  SELECT DISTINCT p.anon_sample_name, p.file_type,
    CASE WHEN p.file_type = 'fasta' THEN 'fasta.gz' ELSE p.file_type END AS ext
  FROM plan p)
SELECT pl.anon_sample_name, pl.file_type,
  coalesce(n.local_name, n.stored_name) || '.' || pl.ext AS target_name,
  EXISTS (SELECT 1 FROM files f
          WHERE f.path = 'portal/' || pl.anon_sample_name || '/' || pl.anon_sample_name || '.' || pl.ext) AS ok
FROM planned pl LEFT JOIN names n ON n.k = pl.anon_sample_name
