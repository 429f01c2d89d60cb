-- uses: image_fields
WITH inserts AS (
  SELECT record_id, db, tbl, pos FROM handled
  WHERE op = 'c' AND db IS NOT NULL AND after IS NOT NULL AND starts_with(tbl, 'outbox')
  QUALIFY record_id = min(record_id) OVER (PARTITION BY db, tbl, pos)
)
SELECT db, tbl, pos,
  coalesce(max(text) FILTER (field = 'aggregate_type'), 'unrouted') AS destination,
  max(text) FILTER (field = 'aggregate_id') AS message_key,
  max(text) FILTER (field = 'event_type') AS event_type,
  max(text) FILTER (field = 'payload') AS payload
FROM inserts i LEFT JOIN image_fields f ON f.record_id = i.record_id AND side = 'after' AND kind = 'VARCHAR'
GROUP BY ALL
