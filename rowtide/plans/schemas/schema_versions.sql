-- uses: schema_statements
SELECT db, tbl, row_number() OVER (PARTITION BY db, tbl ORDER BY pos) AS version_no, history_id, change_type,
  pos AS from_pos,
  (
    SELECT min(n.pos) FROM schema_statements n
    WHERE n.db = s.db AND n.pos > s.pos AND (n.tbl = s.tbl OR n.change_type = 'RENAME' AND n.previous_tbl = s.tbl)
  ) AS to_pos,
  len(column_defs)::INT AS column_count
FROM schema_statements s WHERE change_type <> 'DROP'
