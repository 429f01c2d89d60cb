-- uses: versioned_images, image_fields, declared_columns
WITH expected AS (
  SELECT record_id, name AS field, optional, true AS declared
  FROM versioned_images JOIN declared_columns USING (history_id)
), problems AS (
  SELECT record_id, field,
    CASE
      WHEN declared IS NULL THEN 'UNDECLARED'
      WHEN kind IS NULL THEN 'MISSING'
      WHEN kind = 'NULL' AND NOT optional THEN 'NULL_IN_REQUIRED'
    END AS problem
  FROM expected FULL JOIN (FROM image_fields WHERE side = 'after') USING (record_id, field)
  WHERE record_id IN (SELECT record_id FROM versioned_images WHERE history_id IS NOT NULL)
  UNION ALL
  SELECT record_id, '', 'NO_SCHEMA' FROM versioned_images WHERE history_id IS NULL
)
SELECT db, tbl, field AS column_name, problem, count(*) AS records, min(pos) AS first_pos, max(pos) AS last_pos
FROM versioned_images JOIN problems USING (record_id)
WHERE op IN ('r', 'c', 'u') AND problem IS NOT NULL
GROUP BY ALL
