-- uses: invoice_log
WITH ends AS (
  SELECT invoice_id, min(pos) AS first_pos, max(pos) AS last_pos, count(*) AS changes
  FROM invoice_log WHERE op <> 'r' GROUP BY ALL
)
SELECT e.invoice_id, CASE WHEN f.op = 'c' THEN 'c' WHEN l.op = 'd' THEN 'd' ELSE 'u' END AS net_op,
  first_pos, last_pos, changes, unnest(CASE WHEN l.op = 'd' THEN f.before ELSE l.after END)
FROM ends e
JOIN invoice_log f ON f.invoice_id = e.invoice_id AND f.pos = first_pos
JOIN invoice_log l ON l.invoice_id = e.invoice_id AND l.pos = last_pos
WHERE NOT (f.op = 'c' AND l.op = 'd')
  AND NOT (net_op = 'u' AND f.before IS NOT NULL AND f.before IS NOT DISTINCT FROM l.after)
