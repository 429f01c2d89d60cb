SELECT invoice_id, 'r' AS op, 'billing' AS db, 'invoices' AS tbl, 1740960000000 AS ts_ms, false AS has_before,
  * EXCLUDE (invoice_id)
FROM invoices
