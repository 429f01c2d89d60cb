-- uses: handled
WITH firsts AS (
  SELECT * FROM handled WHERE db IS NOT NULL AND tbl IS NOT NULL
  QUALIFY record_id = min(record_id) OVER (PARTITION BY connector, pos, record_key, value)
)
SELECT connector, db, tbl, count(*) FILTER (op = 'r') AS snapshot_rows,
  min(received_at) FILTER (op = 'r') AS began_at, max(received_at) FILTER (op = 'r') AS ended_at,
  min(received_at) FILTER (op IN ('c', 'u', 'd')) AS first_change_at,
  count(*) FILTER (op IN ('c', 'u', 'd') AND record_id < last_read) AS early_changes
FROM (SELECT *, max(record_id) FILTER (op = 'r') OVER (PARTITION BY connector, db, tbl) AS last_read FROM firsts)
GROUP BY ALL HAVING snapshot_rows > 0
