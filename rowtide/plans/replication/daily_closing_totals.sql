-- uses: invoice_states
-- Rebuilds the whole table once per day.
WITH days AS (
  SELECT day, (SELECT min(pos) FROM invoice_log l WHERE l.day > d.day) AS cut
  FROM (SELECT DISTINCT day FROM invoice_log WHERE day IS NOT NULL) d
), closing AS (
  SELECT * FROM days JOIN invoice_states ON coalesce(pos < cut, true)
  QUALIFY row_number() OVER (PARTITION BY day, invoice_id ORDER BY pos DESC NULLS LAST) = 1 AND op <> 'd'
)
SELECT day, status, currency, count(*) AS invoices, sum(amount) AS amount FROM closing GROUP BY ALL
