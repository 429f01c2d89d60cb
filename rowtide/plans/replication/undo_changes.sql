-- uses: restore_cut
SELECT row_number() OVER (ORDER BY pos DESC, invoice_id DESC) AS step_no, invoice_id, pos,
  translate(op, 'cd', 'dc') AS undo_op, op = 'c' OR before IS NOT NULL AS restorable,
  unnest(CASE WHEN op <> 'c' THEN before END)
FROM invoice_log WHERE op <> 'r' AND pos >= (FROM restore_cut)
