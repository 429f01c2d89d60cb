SELECT * FROM schema_history
WHERE tbl IS NOT NULL AND change_type IN ('CREATE', 'ALTER', 'RENAME', 'DROP')
QUALIFY history_id = min(history_id) OVER (PARTITION BY db, tbl, pos)
