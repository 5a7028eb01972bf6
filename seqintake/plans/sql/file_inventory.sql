SELECT sheet_id, row_idx, col AS "column", path, f.length IS NOT NULL AS "exists", f.length
FROM (SELECT x.sheet_id, x.row_idx, u.col, s.base_dir || '/' || u.cell AS path
      FROM sheet_rows x JOIN sheets s USING (sheet_id),
      LATERAL (SELECT * FROM (VALUES ('fastq1', x.fastq1), ('fastq2', x.fastq2), ('fastq', x.fastq), ('bam', x.bam)) v(col, cell)) u
      WHERE u.cell IS NOT NULL) LEFT JOIN files f USING (path)
