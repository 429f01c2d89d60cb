-- uses: handled, include_entries
SELECT DISTINCT record_id, config_id, h.db, tbl
FROM handled h
LEFT JOIN include_entries e ON e.db = h.db AND (
  entry = h.db || '.' || tbl OR ends_with(entry, '.*') AND starts_with(h.db || '.' || tbl, left(entry, -2))
)
