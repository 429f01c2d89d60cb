-- uses: parsed
WITH attempts AS (
  SELECT record_id, pos, 'unquote' AS repair, doc ->> '$' AS text FROM parsed WHERE json_type(doc) = 'VARCHAR'
  UNION ALL
  SELECT record_id, pos, 'unwrap', doc ->> '$.payload' FROM parsed
  WHERE json_type(doc, '$.payload') = 'OBJECT' AND NOT json_exists(doc, '$.op')
)
SELECT record_id, repair, pos, doc ->> '$.op' AS op, doc ->> '$.source.db' AS db,
  doc ->> '$.source.table' AS tbl, try_cast(doc ->> '$.source.ts_ms' AS BIGINT) AS ts_ms
FROM (SELECT *, CASE WHEN json_valid(text) THEN text END::JSON AS doc FROM attempts)
WHERE json_type(doc, '$.op') = 'VARCHAR'
  AND json_type(doc, '$.source.db') IN ('VARCHAR', 'NULL')
  AND json_type(doc, '$.source.table') IN ('VARCHAR', 'NULL')
  AND json_type(doc, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT', 'NULL')
  AND json_type(doc, '$.before') IN ('OBJECT', 'NULL')
  AND json_type(doc, '$.after') IN ('OBJECT', 'NULL')
