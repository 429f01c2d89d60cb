-- uses: invoice_states
WITH turning_points AS (
  SELECT *, CASE WHEN op <> 'd' THEN (account_no, status, amount, currency, due_date, note, updated_at) END AS content
  FROM invoice_states
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY invoice_id ORDER BY pos NULLS FIRST)
)
SELECT invoice_id, count(content) OVER log_order AS version_no, pos AS from_pos,
  lead(pos) OVER log_order AS to_pos, to_pos IS NULL AS is_current,
  account_no, status, amount, currency, due_date, note, updated_at
FROM turning_points
WINDOW log_order AS (PARTITION BY invoice_id ORDER BY pos NULLS FIRST)
QUALIFY op <> 'd'
