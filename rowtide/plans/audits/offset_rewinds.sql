WITH rewinds AS (
  SELECT *, lag(pos) OVER (PARTITION BY connector ORDER BY commit_id) AS previous_pos FROM offset_commits
  QUALIFY previous_pos IS NOT NULL AND coalesce(pos < previous_pos, true)
)
SELECT commit_id, c.connector, CASE WHEN c.pos IS NULL THEN 'RESET' ELSE 'REWIND' END AS kind,
  previous_pos, c.pos, count(record_id) AS exposed
FROM rewinds c
LEFT JOIN cdc_records r
  ON r.connector = c.connector AND received_at <= committed_at AND r.pos <= previous_pos
  AND coalesce(r.pos > c.pos, true)
GROUP BY ALL
