-- uses: schema_column_changes, include_entries, active_positions
WITH breaking_statements AS (
  SELECT db, tbl, pos, db || '.' || tbl AS full_name,
    string_agg(column_name, ',' ORDER BY column_name) AS columns
  FROM schema_column_changes WHERE breaking GROUP BY db, tbl, pos
), progress AS (
  SELECT config_id, db, greatest(resume_pos, (SELECT max(pos) FROM cdc_records WHERE connector = uid)) AS reached_pos
  FROM active_positions
)
SELECT DISTINCT config_id, db, tbl, pos, b.columns, reached_pos,
  CASE WHEN pos > reached_pos THEN 'PENDING' WHEN pos <= reached_pos THEN 'REACHED' ELSE 'UNKNOWN' END AS state
FROM breaking_statements b
JOIN include_entries USING (db)
JOIN progress USING (config_id, db)
WHERE entry = full_name OR ends_with(entry, '.*') AND starts_with(full_name, left(entry, -2))
