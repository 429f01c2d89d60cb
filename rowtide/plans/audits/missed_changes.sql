-- uses: image_fields
WITH changes AS (
  SELECT * FROM handled WHERE op IN ('r', 'c', 'u', 'd') AND db || tbl || record_key IS NOT NULL
  QUALIFY record_id = min(record_id) OVER (PARTITION BY connector, db, tbl, record_key, pos)
), chained AS (
  SELECT *, lag(record_id) OVER same_row AS previous_id, lag(pos) OVER same_row AS previous_pos,
    lag(op) OVER same_row AS previous_op, (
      SELECT max(t.pos) FROM handled t
      WHERE t.op = 't' AND t.connector = c.connector AND t.db = c.db AND t.tbl = c.tbl AND t.pos <= c.pos
    ) AS truncated_at
  FROM changes c WINDOW same_row AS (PARTITION BY connector, db, tbl, record_key ORDER BY pos)
), differing AS (
  SELECT c.record_id, string_agg(b.field, ',' ORDER BY b.field) AS names
  FROM chained c
  JOIN image_fields b ON b.record_id = c.record_id AND b.side = 'before'
  JOIN image_fields a ON a.record_id = previous_id AND a.side = 'after' AND a.field = b.field
  WHERE a.text IS DISTINCT FROM b.text
    AND ('DOUBLE' IN (a.kind, b.kind) AND try_cast(a.text AS DOUBLE) = try_cast(b.text AS DOUBLE)) IS NOT TRUE
  GROUP BY c.record_id
), judged AS (
  SELECT *, previous_op = 'd' OR coalesce(truncated_at > previous_pos, truncated_at IS NOT NULL) AS is_gone,
    CASE
      WHEN op = 'c' THEN CASE WHEN NOT is_gone THEN 'MISSED_DELETE' END
      WHEN is_gone THEN 'MISSED_CREATE'
      WHEN names IS NOT NULL THEN 'MISSED_UPDATE'
    END AS gap
  FROM chained LEFT JOIN differing USING (record_id) WHERE op <> 'r'
)
SELECT record_id, connector, db, tbl, record_key, pos, previous_pos, gap AS problem,
  CASE WHEN gap = 'MISSED_UPDATE' THEN names END AS fields
FROM judged WHERE gap IS NOT NULL
