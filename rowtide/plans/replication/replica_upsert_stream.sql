-- uses: invoice_log
SELECT * FROM (
  SELECT *, false AS is_deleted, NULL::BIGINT AS last_pos FROM invoices
  UNION ALL
  SELECT invoice_id, unnest(CASE WHEN op = 'd' THEN before ELSE after END), op = 'd', pos FROM invoice_log
)
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY last_pos DESC NULLS LAST) = 1
