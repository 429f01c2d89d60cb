-- uses: schema_statements
WITH RECURSIVE steps AS MATERIALIZED (
  SELECT history_id, db, tbl, change_type, (
      SELECT arg_min(n.history_id, (n.pos, n.history_id)) FROM schema_statements n
      WHERE n.db = s.db AND n.pos > s.pos
        AND s.tbl = CASE n.change_type WHEN 'DROP' THEN n.tbl WHEN 'RENAME' THEN n.previous_tbl END
    ) AS next_id
  FROM schema_statements s
), walk AS (
  SELECT history_id, db, tbl AS created_as, tbl AS final_name, 0::BIGINT AS renames, next_id
  FROM steps WHERE change_type = 'CREATE'
  UNION ALL
  SELECT w.history_id, w.db, created_as, s.tbl, renames + 1, s.next_id
  FROM walk w JOIN steps s ON s.history_id = w.next_id AND s.change_type = 'RENAME'
)
SELECT * EXCLUDE (next_id), next_id IS NOT NULL AS dropped
FROM walk QUALIFY renames = max(renames) OVER (PARTITION BY history_id)
