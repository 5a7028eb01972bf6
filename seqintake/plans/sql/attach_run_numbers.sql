WITH n AS (
SELECT sheet_id, run_number, CAST(row_number() OVER (PARTITION BY sheet_id ORDER BY first_row) AS INTEGER) AS anon_run_number
FROM (SELECT sheet_id, run_number, min(row_idx) AS first_row FROM sheet_rows
      WHERE run_number IS NOT NULL AND NOT list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], run_number) GROUP BY sheet_id, run_number))
SELECT x.sheet_id, x.row_idx, x.sample_name, x.run_number, n.anon_run_number
FROM sheet_rows x LEFT JOIN n ON n.sheet_id = x.sheet_id AND n.run_number = x.run_number
