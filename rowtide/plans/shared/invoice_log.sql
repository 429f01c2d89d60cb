SELECT DISTINCT *,
  timezone('Asia/Shanghai', timezone('UTC', epoch_ms(source.ts_ms)))::DATE AS day
FROM invoice_changes WHERE op IN ('r', 'c', 'u', 'd')
