SELECT sheet_id, CAST(NULL AS BIGINT) AS row_idx, CAST(NULL AS VARCHAR) AS sample, 'column ' || c || ' missing from upload CSV' AS error
FROM (SELECT sheet_id, header, unnest(['batch', 'run_number', 'sample_name', 'control', 'collection_date', 'tags', 'country',
      'region', 'district', 'specimen_organism', 'host', 'instrument_platform', 'primer_scheme']) AS c FROM sheets WHERE header IS NOT NULL)
WHERE NOT list_contains(header, c)
