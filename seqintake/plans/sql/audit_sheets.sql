SELECT sheet_id, 0 AS stage,
  CASE WHEN sheet_id NOT IN (SELECT path FROM files) THEN 'upload CSV does not exist' ELSE 'upload CSV is not UTF-8' END AS error
FROM (SELECT sheet_id, CASE WHEN header_bytes[1:3] = '\xEF\xBB\xBF'::BLOB THEN header_bytes[4:] ELSE header_bytes END AS body FROM sheets)
WHERE sheet_id NOT IN (SELECT path FROM files)
   OR (body IS NOT NULL AND try(decode(body)) IS NULL)
