-- uses: transaction_rows
SELECT gtid, min(pos) AS first_pos, max(pos) AS last_pos, min(ts_ms) AS began_ms,
  count(*) FILTER (kind = 'invoice') AS invoice_rows, count(*) FILTER (kind = 'account') AS account_rows,
  sum(delta) AS amount_delta
FROM transaction_rows GROUP BY gtid
