-- uses: replica_at_rescan
SELECT invoice_id,
  CASE WHEN r.invoice_id IS NULL THEN 'MISSING' WHEN s.invoice_id IS NULL THEN 'EXTRA' ELSE 'DIFFERENT' END AS problem,
  CASE WHEN problem = 'DIFFERENT' THEN array_to_string(list_filter(
    json_keys(to_json(r)), lambda name: json_extract(to_json(r), name) <> json_extract(to_json(s), name)
  ), ',') END AS differing,
  r.amount AS replica_amount, s.amount AS source_amount
FROM replica_at_rescan r FULL JOIN invoice_rescan s USING (invoice_id)
WHERE r IS DISTINCT FROM s
