-- uses: invoice_log, account_log
WITH invoice_events AS (
  SELECT invoice_id, pos, op, source.ts_ms, before, after FROM invoice_log
  UNION ALL
  SELECT invoice_id, NULL, 'r', 1740960000000, NULL,
    struct_pack(account_no, status, amount, currency, due_date, note, updated_at)
  FROM invoices
), images AS (
  SELECT 'invoices' AS tbl, invoice_id::VARCHAR AS row_key, pos, op, ts_ms, side, MAP {
      'invoice_id': invoice_id::VARCHAR, 'account_no': i.account_no, 'status': i.status,
      'amount': (i.amount * 100)::BIGINT::VARCHAR, 'currency': i.currency, 'note': i.note,
      'due_date': (i.due_date - DATE '1970-01-01')::VARCHAR,
      'updated_at': (floor(epoch_us(i.updated_at)::DECIMAL(38, 0) * 0.001)::BIGINT + 28800000)::VARCHAR
    } AS cells
  FROM (SELECT *, unnest(['before', 'after']) AS side, unnest([before, after]) AS i FROM invoice_events)
  WHERE i IS NOT NULL
  UNION ALL
  SELECT 'accounts', account_no, pos, op, source.ts_ms, side, MAP {
      'account_no': account_no, 'holder': i.holder, 'email': i.email, 'phone': i.phone, 'tier': i.tier,
      'credit_limit': (i.credit_limit * 100)::BIGINT::VARCHAR
    }
  FROM (SELECT *, unnest(['before', 'after']) AS side, unnest([before, after]) AS i FROM account_log)
  WHERE i IS NOT NULL
), plain AS (
  SELECT *, CASE WHEN field IN ('amount', 'credit_limit') THEN try_cast(text AS BIGINT) END AS cents
  FROM (SELECT *, unnest(map_keys(cells)) AS field, unnest(map_values(cells)) AS text FROM images)
), encoded AS (
  SELECT *, coalesce(to_base64(unhex(
      right(lpad(hex(cents), 16, '0'), 2 * (length(bin(greatest(cents, ~cents))) // 8 + 1))
    )), text) AS written
  FROM plain
)
SELECT tbl, row_key, pos AS change_pos, field, op, ts_ms,
  max(written) FILTER (side = 'before') AS before_value, max(written) FILTER (side = 'after') AS after_value
FROM encoded GROUP BY ALL
