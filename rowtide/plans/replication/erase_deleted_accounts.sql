-- uses: last_account_changes
SELECT c.account_no, pos AS closed_pos,
  (SELECT count(*) FROM account_changes a WHERE a.account_no = c.account_no) AS account_rows,
  (
    SELECT count(*) FROM invoice_changes i WHERE c.account_no IN (i.before.account_no, i.after.account_no)
  ) AS invoice_rows,
  (SELECT count(i.before.note) FROM invoice_changes i WHERE i.before.account_no = c.account_no)
    + (SELECT count(i.after.note) FROM invoice_changes i WHERE i.after.account_no = c.account_no) AS notes_erased
FROM last_account_changes c WHERE op = 'd'
