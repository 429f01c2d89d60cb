-- uses: invoice_states
WITH priors AS (
  SELECT invoice_id, pos, lag(pos) OVER log_order AS previous_pos,
    lag(CASE WHEN op <> 'd' THEN struct_pack(account_no, status, amount, currency, due_date, note, updated_at) END)
      OVER log_order AS prior_row
  FROM invoice_states
  WINDOW log_order AS (PARTITION BY invoice_id ORDER BY pos NULLS FIRST)
)
SELECT invoice_id, pos, op,
  CASE
    WHEN op = 'c' AND prior_row IS NOT NULL THEN 'CREATE_ON_EXISTING'
    WHEN op IN ('u', 'd') AND prior_row IS NULL THEN 'NO_PRIOR_ROW'
    WHEN op IN ('u', 'd') AND before IS NULL THEN 'NO_BEFORE'
    WHEN op IN ('u', 'd') AND before IS DISTINCT FROM prior_row THEN 'BEFORE_MISMATCH'
  END AS problem,
  previous_pos
FROM invoice_log JOIN priors USING (invoice_id, pos) WHERE problem IS NOT NULL
