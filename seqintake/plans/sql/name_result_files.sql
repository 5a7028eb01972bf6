SELECT mapping_file, line_no, t.file_type,
  CASE WHEN anon_sample_name <> '' THEN anon_sample_name || '.' || t.ext END AS anon_name,
  CASE WHEN local_sample_name <> '' THEN local_sample_name || '.' || t.ext END AS local_name
FROM mappings CROSS JOIN (VALUES ('fasta', 'fasta.gz'), ('json', 'json'), ('bam', 'bam'), ('vcf', 'vcf')) t(file_type, ext)
