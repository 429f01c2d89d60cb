-- uses: current_state
SELECT account_no, currency, count(*) AS open_invoices, sum(amount) AS open_amount, max(amount) AS max_amount
FROM current_state WHERE status IN ('ISSUED', 'OVERDUE') GROUP BY ALL
