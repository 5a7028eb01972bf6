SELECT sheet_id, CAST(NULL AS BIGINT) AS row_idx, CAST(NULL AS VARCHAR) AS sample,
  'upload CSV in old format; please provide in new format' AS error
FROM sheets WHERE header IS NOT NULL
  AND list_has_all(header, ['name', 'specimenOrganism', 'collectionDate', 'submissionDescription', 'instrument_model'])
