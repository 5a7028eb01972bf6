SELECT path, qname,
  min(CASE WHEN flag & 64 <> 0 AND flag & 128 = 0 THEN record_idx END) AS record_1,
  min(CASE WHEN flag & 128 <> 0 AND flag & 64 = 0 THEN record_idx END) AS record_2,
  count(*) AS n_records
FROM alignments WHERE flag & 2304 = 0 GROUP BY path, qname
