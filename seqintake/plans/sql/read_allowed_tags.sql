WITH t AS (SELECT organisation, NULLIF(regexp_replace(line, '[ \t\r\n]+$', ''), '') AS tag FROM permitted_tags)
SELECT DISTINCT organisation, tag FROM t WHERE tag IS NOT NULL
UNION ALL
SELECT organisation, CAST(NULL AS VARCHAR) FROM t GROUP BY organisation HAVING count(tag) = 0
