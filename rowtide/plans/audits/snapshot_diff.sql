SELECT invoice_id, op, CASE WHEN op = 'u' THEN changed END AS changed, shown.* EXCLUDE (invoice_id)
FROM (
  SELECT invoice_id, CASE WHEN o.invoice_id IS NULL THEN 'c' WHEN n.invoice_id IS NULL THEN 'd' ELSE 'u' END AS op,
    CASE WHEN n.invoice_id IS NULL THEN o ELSE n END AS shown,
    array_to_string(list_filter(
      json_keys(to_json(o)), lambda name: json_extract(to_json(o), name) <> json_extract(to_json(n), name)
    ), ',') AS changed
  FROM invoices o FULL JOIN invoice_rescan n USING (invoice_id)
  WHERE o IS DISTINCT FROM n
)
