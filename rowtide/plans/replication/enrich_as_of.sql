-- uses: invoice_log, account_log
SELECT invoice_id, i.pos, i.op, i.account_no, a.pos AS account_pos,
  CASE WHEN a.op IS NULL THEN 'UNKNOWN' WHEN a.op = 'd' THEN 'DELETED' ELSE 'LIVE' END AS account_state,
  CASE WHEN a.op <> 'd' THEN a.after.tier END AS tier,
  CASE WHEN a.op <> 'd' THEN a.after.credit_limit END AS credit_limit
FROM (SELECT *, CASE WHEN op = 'd' THEN before.account_no ELSE after.account_no END AS account_no FROM invoice_log) i
ASOF LEFT JOIN account_log a ON a.account_no = i.account_no AND i.pos >= a.pos
