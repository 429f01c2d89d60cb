-- uses: handled
SELECT db, tbl, record_key, record_id, pos, op, after::VARCHAR AS row_json
FROM (
  SELECT * FROM handled
  WHERE db IS NOT NULL AND tbl IS NOT NULL AND record_key IS NOT NULL AND op IN ('r', 'c', 'u', 'd')
  QUALIFY row_number() OVER (PARTITION BY db, tbl, record_key ORDER BY pos DESC, record_id DESC) = 1
) r
WHERE op <> 'd' AND NOT EXISTS (FROM handled t WHERE t.op = 't' AND t.db = r.db AND t.tbl = r.tbl AND t.pos > r.pos)
