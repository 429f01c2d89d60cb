-- uses: image_fields
WITH cells AS (
  SELECT record_id, side || '_' || field AS cell,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN try_cast(text AS BIGINT) END AS number,
    CASE WHEN kind = 'VARCHAR' THEN text END AS string
  FROM image_fields
)
SELECT record_id, pos, op, ts_ms,
  max(number) FILTER (cell = 'before_id') AS before_id,
  max(string) FILTER (cell = 'before_stage') AS before_stage,
  max(number) FILTER (cell = 'before_weight_g') AS before_weight_g,
  max(number) FILTER (cell = 'after_id') AS after_id,
  max(string) FILTER (cell = 'after_stage') AS after_stage,
  max(number) FILTER (cell = 'after_weight_g') AS after_weight_g
FROM handled LEFT JOIN cells USING (record_id)
WHERE db = 'freight_main' AND tbl = 'parcel'
GROUP BY ALL
