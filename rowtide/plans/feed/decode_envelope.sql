-- uses: image_fields
SELECT record_id, field, op, db, tbl, ts_ms,
  bool_or(side = 'before') AS in_before, bool_or(side = 'after') AS in_after,
  any_value(text) FILTER (side = 'before') AS before_value,
  any_value(text) FILTER (side = 'after') AS after_value
FROM handled JOIN image_fields USING (record_id)
GROUP BY ALL
