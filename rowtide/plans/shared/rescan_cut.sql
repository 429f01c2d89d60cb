-- uses: invoice_log
SELECT min(pos) FROM invoice_log WHERE source.ts_ms >= 1742774400000
