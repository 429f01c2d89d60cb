-- uses: handled, schema_versions
-- Written rows with the version in force, if any.
SELECT h.record_id, h.db, h.tbl, h.pos, h.op, h.after, v.history_id
FROM handled h
LEFT JOIN schema_versions v
  ON v.db = h.db AND v.tbl = h.tbl AND v.from_pos <= h.pos AND coalesce(h.pos < v.to_pos, true)
WHERE h.db IS NOT NULL AND h.tbl IS NOT NULL AND h.after IS NOT NULL
