-- uses: invoice_log
WITH RECURSIVE deletes AS (
  SELECT invoice_id, pos, moved_to FROM invoice_log WHERE op = 'd'
), moves AS MATERIALIZED (
  SELECT *, (SELECT min(pos) FROM deletes n WHERE n.invoice_id = m.moved_to AND n.pos > m.pos) AS next_pos
  FROM deletes m WHERE moved_to IS NOT NULL
), walk AS (
  SELECT *, 1::BIGINT AS hops FROM moves
  UNION ALL
  SELECT w.invoice_id, w.pos, m.moved_to, m.next_pos, hops + 1
  FROM walk w JOIN moves m ON m.invoice_id = w.moved_to AND m.pos = w.next_pos
)
SELECT invoice_id, pos, moved_to AS final_id, hops, next_pos IS NOT NULL AS deleted
FROM walk QUALIFY hops = max(hops) OVER (PARTITION BY invoice_id, pos)
