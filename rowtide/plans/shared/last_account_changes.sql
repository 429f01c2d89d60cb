-- uses: account_log
SELECT * FROM account_log QUALIFY pos = max(pos) OVER (PARTITION BY account_no)
