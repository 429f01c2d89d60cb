-- uses: current_state, last_account_changes
SELECT invoice_id, account_no, amount, CASE WHEN op = 'd' THEN 'DELETED' ELSE 'NEVER_SEEN' END AS problem,
  pos AS deleted_pos
FROM current_state LEFT JOIN last_account_changes USING (account_no)
WHERE account_no IS NOT NULL AND coalesce(op = 'd', true)
