-- uses: classified
SELECT record_id, connector, pos,
  CASE WHEN json_type(doc, '$.source.db') = 'VARCHAR' THEN db END AS db,
  CASE WHEN json_type(doc, '$.source.table') = 'VARCHAR' THEN tbl END AS tbl,
  ts_ms, doc ->> '$.ddl' AS ddl
FROM classified
WHERE json_type(doc, '$.ddl') = 'VARCHAR' AND json_type(doc, '$.op') IS NULL
