-- uses: schema_versions, declared_columns
WITH alters AS (
  SELECT db, tbl, n.from_pos AS pos, o.history_id AS old_id, n.history_id AS new_id
  FROM schema_versions n JOIN schema_versions o USING (db, tbl)
  WHERE n.change_type = 'ALTER' AND o.to_pos = n.from_pos
)
SELECT db, tbl, pos, name AS column_name,
  CASE
    WHEN o.history_id IS NULL THEN 'ADDED'
    WHEN n.history_id IS NULL THEN 'DROPPED'
    WHEN (o.type_name, o.size, o.scale) IS DISTINCT FROM (n.type_name, n.size, n.scale) THEN 'RETYPED'
    WHEN o.optional IS DISTINCT FROM n.optional THEN 'NULLABILITY'
  END AS change,
  o.type_name AS old_type, n.type_name AS new_type,
  CASE
    WHEN change = 'DROPPED' OR n.optional IS FALSE AND o.optional IS NOT FALSE THEN true
    WHEN old_type = 'INT' AND new_type = 'BIGINT' THEN false
    WHEN n.size > o.size AND (old_type, o.scale) IS NOT DISTINCT FROM (new_type, n.scale) THEN false
    ELSE change = 'RETYPED'
  END AS breaking
FROM (FROM alters JOIN declared_columns ON history_id = old_id) o
FULL JOIN (FROM alters JOIN declared_columns ON history_id = new_id) n USING (db, tbl, pos, name)
WHERE change IS NOT NULL
