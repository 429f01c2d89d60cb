-- uses: schema_versions, declared_columns
WITH current_shards AS (
  SELECT history_id, db, regexp_replace(tbl, '_[0-9]+$', '') AS logical_tbl,
    count(*) OVER (PARTITION BY db, logical_tbl) AS shards
  FROM schema_versions WHERE to_pos IS NULL AND regexp_matches(tbl, '_[0-9]+$')
)
SELECT db, logical_tbl, name AS column_name, shards, count(*) AS shards_with,
  count(DISTINCT (type_name, size, scale, optional)) AS definitions
FROM current_shards JOIN declared_columns USING (history_id)
GROUP BY ALL HAVING shards_with < shards OR definitions > 1
