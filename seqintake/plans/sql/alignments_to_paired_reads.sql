WITH info AS (
  SELECT s.sheet_id, s.base_dir, s.organisation, s.header,
    CASE WHEN list_contains(s.header, 'bam') THEN (CASE fp.p WHEN 'Illumina' THEN 'paired_bam' WHEN 'Nanopore' THEN 'single_bam' END)
         WHEN list_contains(s.header, 'fastq') THEN 'single_fastq'
         WHEN list_contains(s.header, 'fastq1') AND list_contains(s.header, 'fastq2') THEN 'paired_fastq' END AS layout
  FROM sheets s
  LEFT JOIN (SELECT sheet_id, first(instrument_platform ORDER BY row_idx) AS p FROM sheet_rows GROUP BY sheet_id) fp USING (sheet_id)
  WHERE s.header IS NOT NULL
),
info2 AS (
  SELECT *, CASE WHEN layout IN ('paired_bam', 'single_bam') THEN ['bam'] WHEN layout = 'single_fastq' THEN ['fastq']
                 WHEN layout = 'paired_fastq' THEN ['fastq1', 'fastq2'] END AS file_columns,
            CASE WHEN layout IN ('paired_bam', 'paired_fastq') THEN 'Illumina' WHEN layout IN ('single_bam', 'single_fastq') THEN 'Nanopore' END AS platform
  FROM info
),
r AS (
  SELECT i.sheet_id, i.base_dir, i.organisation, i.header, i.layout, i.file_columns, i.platform, x.row_idx,
    CASE WHEN list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], x.batch) THEN NULL ELSE x.batch END AS batch,
    CASE WHEN list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], x.run_number) THEN NULL ELSE x.run_number END AS run_number,
    CASE WHEN list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], x.sample_name) THEN NULL ELSE x.sample_name END AS sample_name,
    CASE WHEN list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], x.fastq1) THEN NULL ELSE x.fastq1 END AS fastq1,
    CASE WHEN list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], x.fastq2) THEN NULL ELSE x.fastq2 END AS fastq2,
    CASE WHEN list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], x.fastq) THEN NULL ELSE x.fastq END AS fastq,
    CASE WHEN list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], x.bam) THEN NULL ELSE x.bam END AS bam,
    CASE WHEN list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], x.control) THEN NULL ELSE x.control END AS control,
    CASE WHEN list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], x.collection_date) THEN NULL ELSE x.collection_date END AS collection_date,
    CASE WHEN list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], x.tags) THEN NULL ELSE x.tags END AS tags,
    CASE WHEN list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], x.country) THEN NULL ELSE x.country END AS country,
    CASE WHEN list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], x.region) THEN NULL ELSE x.region END AS region,
    CASE WHEN list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], x.district) THEN NULL ELSE x.district END AS district,
    CASE WHEN list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], x.specimen_organism) THEN NULL ELSE x.specimen_organism END AS specimen_organism,
    CASE WHEN list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], x.host) THEN NULL ELSE x.host END AS host,
    CASE WHEN list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], x.instrument_platform) THEN NULL ELSE x.instrument_platform END AS instrument_platform,
    CASE WHEN list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], x.primer_scheme) THEN NULL ELSE x.primer_scheme END AS primer_scheme
  FROM sheet_rows x JOIN info2 i USING (sheet_id)
),
a AS (
  SELECT path, qname, record_idx, CASE WHEN flag & 16 <> 0 AND seq <> '*' THEN reverse(translate(seq, 'ACGT', 'TGCA')) ELSE seq END AS seq, CASE WHEN flag & 16 <> 0 AND qual <> '*' THEN reverse(qual) ELSE qual END AS qual,
    CASE WHEN flag & 64 <> 0 AND flag & 128 = 0 THEN 1 WHEN flag & 128 <> 0 AND flag & 64 = 0 THEN 2 END AS mate
  FROM alignments
  WHERE path IN (SELECT base_dir || '/' || bam FROM r WHERE layout = 'paired_bam' AND bam IS NOT NULL) AND flag & 2304 = 0),
m AS (SELECT path, qname, mate, arg_min(seq, record_idx) AS seq, arg_min(qual, record_idx) AS qual FROM a WHERE mate IS NOT NULL GROUP BY ALL),
t AS (SELECT path, qname FROM m GROUP BY path, qname HAVING count(DISTINCT mate) = 2)
SELECT path, qname, mate, qname || '/' || mate AS name, seq, qual FROM m JOIN t USING (path, qname)
