SELECT sheet_id, CAST(NULL AS BIGINT) AS row_idx, CAST(NULL AS VARCHAR) AS sample, 'no sample_name column in upload CSV' AS error
FROM sheets WHERE header IS NOT NULL AND NOT list_contains(header, 'sample_name')
