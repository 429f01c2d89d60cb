-- uses: current_state, rescan_cut
WITH healed AS (
  SELECT * EXCLUDE (pos, op) FROM (
    SELECT *, NULL::BIGINT AS pos, 'r' AS op FROM invoice_rescan
    UNION ALL
    SELECT * FROM invoice_states WHERE pos >= (FROM rescan_cut)
  )
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY pos DESC NULLS LAST) = 1 AND op <> 'd'
)
SELECT invoice_id,
  CASE WHEN r.invoice_id IS NULL THEN 'insert' WHEN h.invoice_id IS NULL THEN 'delete' ELSE 'update' END AS action,
  h.* EXCLUDE (invoice_id)
FROM (SELECT * EXCLUDE (last_pos) FROM current_state) r FULL JOIN healed h USING (invoice_id)
WHERE r IS DISTINCT FROM h
