SELECT g.path, m.local_sample_name, g.record_idx,
  CASE WHEN g.record_idx = 0 THEN m.local_sample_name || '|' || g.id ELSE g.header END AS header, g.seq
FROM (SELECT *, regexp_extract(path, '^portal/([^/]+)/', 1) AS id FROM genomes WHERE path LIKE 'portal/%') g
JOIN (SELECT DISTINCT lower(anon_sample_name) AS k, local_sample_name FROM mappings WHERE local_sample_name <> '') m
  ON m.k = lower(g.id)
WHERE g.path = 'portal/' || g.id || '/' || g.id || '.fasta.gz'
