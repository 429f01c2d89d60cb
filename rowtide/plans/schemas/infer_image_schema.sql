-- uses: image_fields
SELECT db, tbl, field,
  CASE
    WHEN bool_and(kind = 'NULL') THEN 'unknown'
    WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT')) THEN 'integer'
    WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'number'
    WHEN bool_and(kind IN ('NULL', 'BOOLEAN')) THEN 'boolean'
    WHEN bool_and(kind IN ('NULL', 'VARCHAR')) THEN 'string'
    WHEN bool_and(kind IN ('NULL', 'OBJECT')) THEN 'object'
    WHEN bool_and(kind IN ('NULL', 'ARRAY')) THEN 'array'
    ELSE 'mixed'
  END AS inferred_type,
  count(*) AS images, count(*) FILTER (kind = 'NULL') AS nulls, min(pos) AS first_pos, max(pos) AS last_pos
FROM handled JOIN image_fields USING (record_id)
WHERE db IS NOT NULL AND tbl IS NOT NULL
GROUP BY db, tbl, field
