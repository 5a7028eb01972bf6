SELECT sheet_id, CAST(NULL AS BIGINT) AS row_idx, CAST(NULL AS VARCHAR) AS sample, 'no samples in upload CSV' AS error
FROM sheets WHERE header IS NOT NULL AND sheet_id NOT IN (SELECT sheet_id FROM sheet_rows)
