WITH t AS (SELECT seq FROM genomes WHERE path = 'reference/target.fasta' AND record_idx = 0),
strands AS (SELECT seq AS s FROM t UNION ALL SELECT reverse(translate(seq, 'ACGT', 'TGCA')) FROM t),
km AS (
  SELECT DISTINCT w FROM (SELECT substr(s, unnest(range(1, length(s) - 13)), 15) AS w FROM strands)
  WHERE regexp_full_match(w, '[ACGT]{15}')),
rd AS (SELECT sheet_id, sample_name, read_idx, mate, seq FROM reads WHERE mate IN (1, 2)),
win AS (SELECT sheet_id, sample_name, read_idx, mate, p, substr(seq, p, 15) AS w
        FROM (SELECT *, unnest(range(1, length(seq) - 13)) AS p FROM rd)),
hits AS (SELECT win.* FROM win JOIN km USING (w)),
cov AS (SELECT sheet_id, sample_name, read_idx, mate, count(DISTINCT p + j) AS covered
        FROM (SELECT *, unnest(range(0, 15)) AS j FROM hits) GROUP BY ALL),
scored AS (
  SELECT rd.sheet_id, rd.sample_name, rd.read_idx, rd.mate, coalesce(cov.covered, 0) AS covered,
    coalesce(cov.covered, 0) >= 50 OR coalesce(cov.covered, 0) >= 0.5 * length(rd.seq) AS passed
  FROM rd LEFT JOIN cov USING (sheet_id, sample_name, read_idx, mate))
SELECT sheet_id, sample_name, read_idx,
  CAST(max(CASE WHEN mate = 1 THEN covered END) AS INTEGER) AS covered_1,
  CAST(max(CASE WHEN mate = 2 THEN covered END) AS INTEGER) AS covered_2,
  bool_or(passed) AS kept
FROM scored GROUP BY sheet_id, sample_name, read_idx
