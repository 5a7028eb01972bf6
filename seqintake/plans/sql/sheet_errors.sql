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
with_rows AS (SELECT DISTINCT sheet_id FROM r),
dup AS (SELECT sheet_id FROM r GROUP BY sheet_id HAVING count(sample_name) > count(DISTINCT sample_name)),
s2 AS (
SELECT sheet_id, row_idx, sample_name AS sample, col || ' cannot be empty' AS error FROM (SELECT sheet_id, row_idx, sample_name, 'batch' AS col, batch AS v FROM r WHERE list_contains(header, 'batch') UNION ALL SELECT sheet_id, row_idx, sample_name, 'collection_date' AS col, collection_date AS v FROM r WHERE list_contains(header, 'collection_date') UNION ALL SELECT sheet_id, row_idx, sample_name, 'country' AS col, country AS v FROM r WHERE list_contains(header, 'country') UNION ALL SELECT sheet_id, row_idx, sample_name, 'tags' AS col, tags AS v FROM r WHERE list_contains(header, 'tags') UNION ALL SELECT sheet_id, row_idx, sample_name, 'host' AS col, host AS v FROM r WHERE list_contains(header, 'host') UNION ALL SELECT sheet_id, row_idx, sample_name, 'specimen_organism' AS col, specimen_organism AS v FROM r WHERE list_contains(header, 'specimen_organism') UNION ALL SELECT sheet_id, row_idx, sample_name, 'primer_scheme' AS col, primer_scheme AS v FROM r WHERE list_contains(header, 'primer_scheme') UNION ALL SELECT sheet_id, row_idx, sample_name, 'instrument_platform' AS col, instrument_platform AS v FROM r WHERE list_contains(header, 'instrument_platform')) WHERE v IS NULL
UNION ALL
SELECT sheet_id, row_idx, sample_name AS sample, 'batch can only contain characters (A-Za-z0-9._-)' AS error FROM r WHERE list_contains(header, 'batch') AND batch IS NOT NULL AND NOT regexp_full_match(batch, '[A-Za-z0-9._-]+')
UNION ALL
SELECT sheet_id, row_idx, sample_name AS sample, 'run_number can only contain characters (A-Za-z0-9._-)' AS error FROM r WHERE list_contains(header, 'run_number') AND run_number IS NOT NULL AND NOT regexp_full_match(run_number, '[A-Za-z0-9._-]+')
UNION ALL
SELECT sheet_id, row_idx, sample_name AS sample, 'sample_name can only contain characters (A-Za-z0-9._-)' AS error FROM r WHERE list_contains(header, 'sample_name') AND sample_name IS NOT NULL AND NOT regexp_full_match(sample_name, '[A-Za-z0-9._-]+')
UNION ALL
SELECT sheet_id, row_idx, sample_name AS sample, 'tags can only contain characters (A-Za-z0-9:_-)' AS error FROM r WHERE list_contains(header, 'tags') AND tags IS NOT NULL AND NOT regexp_full_match(tags, '[A-Za-z0-9:_-]+')
UNION ALL
SELECT sheet_id, row_idx, sample_name AS sample, 'district can only contain characters (\sA-Za-z0-9:_-)' AS error FROM r WHERE list_contains(header, 'district') AND district IS NOT NULL AND NOT regexp_full_match(district, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}A-Za-z0-9:_-]+')
UNION ALL
SELECT sheet_id, row_idx, sample_name AS sample, control || ' in the control field is not valid: field must be either empty or contain the one of the keywords positive or negative' AS error FROM r WHERE list_contains(header, 'control') AND control IS NOT NULL AND NOT list_contains(['positive','negative'], control)
UNION ALL
SELECT sheet_id, row_idx, sample_name AS sample, 'host can only contain the keyword human' AS error FROM r WHERE list_contains(header, 'host') AND host IS NOT NULL AND NOT list_contains(['human'], host)
UNION ALL
SELECT sheet_id, row_idx, sample_name AS sample, 'specimen_organism can only contain the keyword SARS-CoV-2' AS error FROM r WHERE list_contains(header, 'specimen_organism') AND specimen_organism IS NOT NULL AND NOT list_contains(['SARS-CoV-2'], specimen_organism)
UNION ALL
SELECT sheet_id, row_idx, sample_name AS sample, 'primer_scheme can only contain the keyword auto' AS error FROM r WHERE list_contains(header, 'primer_scheme') AND primer_scheme IS NOT NULL AND NOT list_contains(['auto'], primer_scheme)
UNION ALL
SELECT sheet_id, row_idx, sample_name AS sample, 'instrument_platform can only contain one of the keywords Illumina or Nanopore' AS error FROM r WHERE list_contains(header, 'instrument_platform') AND instrument_platform IS NOT NULL AND NOT list_contains(['Illumina','Nanopore'], instrument_platform)
UNION ALL
SELECT sheet_id, row_idx, sample_name AS sample,
  CASE WHEN d <= TIMESTAMP '2019-01-01 00:00:00' THEN 'collection_date cannot be before 2019-01-01' ELSE 'collection_date cannot be in the future' END AS error
FROM (SELECT *, (CASE WHEN regexp_full_match(collection_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN try_cast(collection_date AS TIMESTAMP) END) AS d FROM r WHERE list_contains(header, 'collection_date'))
WHERE d <= TIMESTAMP '2019-01-01 00:00:00' OR d > TIMESTAMP '2026-12-31 00:00:00'
UNION ALL
SELECT sheet_id, row_idx, sample_name AS sample, 'tags are duplicated' AS error
FROM r WHERE list_contains(header, 'tags') AND tags IS NOT NULL
  AND len(list_distinct(string_split(tags, ':'))) < len(string_split(tags, ':'))
UNION ALL
SELECT sheet_id, row_idx, sample_name AS sample, country || ' is not a valid ISO-3166-1 country' AS error
FROM r WHERE list_contains(header, 'country') AND country IS NOT NULL AND country NOT IN (SELECT alpha_3 FROM countries)
UNION ALL
SELECT sheet_id, CAST(NULL AS BIGINT) AS row_idx, CAST(NULL AS VARCHAR) AS sample, 'instrument_platform must be unique' AS error
FROM r WHERE list_contains(header, 'instrument_platform')
GROUP BY sheet_id HAVING count(DISTINCT instrument_platform) + max(CASE WHEN instrument_platform IS NULL THEN 1 ELSE 0 END) <> 1
)
SELECT sheet_id, CAST(NULL AS VARCHAR) AS sample, 'sample_name must be unique' AS error FROM dup
UNION ALL
SELECT sheet_id, sample, error FROM s2 WHERE sheet_id NOT IN (SELECT sheet_id FROM dup)
UNION ALL
SELECT sheet_id, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM with_rows
WHERE sheet_id NOT IN (SELECT sheet_id FROM dup) AND sheet_id NOT IN (SELECT sheet_id FROM s2)
