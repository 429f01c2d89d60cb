-- uses: invoice_log
SELECT * FROM (
  SELECT invoice_id, pos,
    unnest(['account_no', 'status', 'amount', 'currency', 'due_date', 'note', 'updated_at']) AS column_name,
    unnest([
      before.account_no, before.status, before.amount::VARCHAR, before.currency, before.due_date::VARCHAR,
      before.note, strftime(before.updated_at, '%Y-%m-%d %H:%M:%S.%f')
    ]) AS old_value,
    unnest([
      after.account_no, after.status, after.amount::VARCHAR, after.currency, after.due_date::VARCHAR,
      after.note, strftime(after.updated_at, '%Y-%m-%d %H:%M:%S.%f')
    ]) AS new_value
  FROM invoice_log WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL
)
WHERE old_value IS DISTINCT FROM new_value
