-- uses: invoice_log
-- What each snapshot row (null pos) and each change says the invoice is.
SELECT *, NULL::BIGINT AS pos, 'r' AS op FROM invoices
UNION ALL
SELECT invoice_id, after.*, pos, op FROM invoice_log
