-- uses: invoice_log, account_log
SELECT * FROM (
  SELECT 'invoice' AS kind, invoice_id::VARCHAR AS row_key, pos, op, source.gtid, source.ts_ms,
    coalesce(CASE WHEN op <> 'd' THEN after.amount END, 0)
      - coalesce(CASE WHEN op <> 'c' THEN before.amount END, 0) AS delta
  FROM invoice_log
  UNION ALL
  SELECT 'account', account_no, pos, op, source.gtid, source.ts_ms, 0 FROM account_log
)
WHERE op <> 'r' AND gtid IS NOT NULL
