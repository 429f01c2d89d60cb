-- uses: invoice_log
WITH deciding AS (
  SELECT invoice_id, day, max(pos) AS pos, arg_max(op, pos) AS op FROM invoice_log GROUP BY ALL
), met AS (
  SELECT d.day, d.op = 'd' AS deletes, coalesce(max(e.pos) > d.pos, false) AS is_stale,
    coalesce(arg_max(e.op, e.pos) <> 'd', d.invoice_id IN (SELECT invoice_id FROM invoices)) AS existed
  FROM deciding d
  LEFT JOIN deciding e ON e.invoice_id = d.invoice_id AND e.day < coalesce(d.day, 'infinity')
  GROUP BY d.invoice_id, d.day, d.op, d.pos
), loads AS (
  SELECT day,
    count(*) FILTER (NOT is_stale AND NOT deletes AND NOT existed) AS inserted,
    count(*) FILTER (NOT is_stale AND NOT deletes AND existed) AS updated,
    count(*) FILTER (NOT is_stale AND deletes AND existed) AS deleted,
    count(*) FILTER (NOT is_stale AND deletes AND NOT existed) AS absent,
    count(*) FILTER (is_stale) AS stale
  FROM met GROUP BY day
)
SELECT *,
  ((SELECT count(*) FROM invoices) + sum(inserted - deleted) OVER (ORDER BY day NULLS LAST))::BIGINT AS rows_after
FROM loads
