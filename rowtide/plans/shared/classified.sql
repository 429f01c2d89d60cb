-- uses: parsed
SELECT *,
  CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN NULL
    WHEN coalesce(json_type(doc, '$.op'), '') NOT IN ('VARCHAR', 'NULL') THEN 'op'
    WHEN coalesce(json_type(doc, '$.source'), '') NOT IN ('OBJECT', 'NULL') THEN 'source'
    WHEN 'NULL' IN (json_type(doc, '$.op'), json_type(doc, '$.source')) THEN NULL
    WHEN coalesce(json_type(doc, '$.source.db'), '') NOT IN ('VARCHAR', 'NULL') THEN 'source.db'
    WHEN coalesce(json_type(doc, '$.source.table'), '') NOT IN ('VARCHAR', 'NULL') THEN 'source.table'
    WHEN json_type(doc, '$.source.ts_ms') IS DISTINCT FROM 'NULL' AND ts_ms IS NULL THEN 'source.ts_ms'
    WHEN coalesce(json_type(doc, '$.before'), '') NOT IN ('OBJECT', 'NULL') THEN 'before'
    WHEN coalesce(json_type(doc, '$.after'), '') NOT IN ('OBJECT', 'NULL') THEN 'after'
  END AS faulty_field,
  CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'SKIP_NON_STRUCT'
    WHEN faulty_field IS NOT NULL THEN 'ERROR'
    WHEN 'NULL' IN (json_type(doc, '$.op'), json_type(doc, '$.source')) THEN 'SKIP_NULL_OP_OR_SOURCE'
    ELSE 'HANDLED'
  END AS outcome
FROM (
  SELECT *,
    doc ->> '$.op' AS op,
    doc ->> '$.source.db' AS db,
    doc ->> '$.source.table' AS tbl,
    CASE WHEN json_type(doc, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT')
      THEN try_cast(doc ->> '$.source.ts_ms' AS BIGINT) END AS ts_ms,
    CASE WHEN json_type(doc, '$.before') = 'OBJECT' THEN json_extract(doc, '$.before') END AS before,
    CASE WHEN json_type(doc, '$.after') = 'OBJECT' THEN json_extract(doc, '$.after') END AS after
  FROM parsed
)
