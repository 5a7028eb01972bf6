WITH h AS (SELECT sheet_id, sha256(sheet_id) AS hx FROM sheets),
folded AS (
  SELECT sheet_id, list_reduce(
    list_transform(range(16), lambda i: CAST(('0x' || substr(hx, i * 4 + 1, 4)) AS BIGINT)),
    lambda acc, x: (acc * 65536 + x) % 4586471424) AS n
  FROM h)
SELECT sheet_id, 'B-' || array_to_string(list_transform(range(7),
  lambda i: substr('BCDFGHJKMPQRTVWXY2346789', CAST((n // CAST(pow(24, i) AS BIGINT)) % 24 AS INTEGER) + 1, 1)), '')
  AS anon_batch
FROM folded
