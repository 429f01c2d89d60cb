SELECT invoice_id, row_number() OVER (PARTITION BY invoice_id ORDER BY pos NULLS FIRST) AS event_no,
  * EXCLUDE (invoice_id)
FROM (
  SELECT 'snapshot' AS phase, 'r' AS op, NULL::BIGINT AS pos, * FROM invoices
  UNION
  SELECT 'change', op, pos, invoice_id, unnest(CASE WHEN op = 'd' THEN before ELSE after END)
  FROM invoice_changes WHERE op IS NOT NULL AND source IS NOT NULL
)
