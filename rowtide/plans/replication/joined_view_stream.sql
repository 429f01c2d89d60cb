-- uses: current_state, last_account_changes
SELECT invoice_id, i.account_no, status, amount, a.account_no IS NOT NULL AS has_account, after.holder, after.tier
FROM current_state i LEFT JOIN last_account_changes a ON a.account_no = i.account_no AND a.op <> 'd'
