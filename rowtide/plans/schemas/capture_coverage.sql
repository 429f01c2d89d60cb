-- uses: schema_versions, include_entries, run_status
SELECT v.db, v.tbl, count(DISTINCT config_id) AS configs,
  count(DISTINCT config_id) FILTER (datasource_type = 'MYSQL' AND s.running_status = 'RUNNING') AS running,
  CASE WHEN configs = 0 THEN 'UNCONFIGURED' WHEN running = 0 THEN 'IDLE'
    WHEN running = 1 THEN 'CAPTURED' ELSE 'DUPLICATED' END AS coverage
FROM schema_versions v
LEFT JOIN include_entries e ON e.db = v.db AND (
  entry = v.db || '.' || v.tbl OR ends_with(entry, '.*') AND starts_with(v.db || '.' || v.tbl, left(entry, -2))
)
LEFT JOIN cdc_config c ON c.id = config_id
LEFT JOIN run_status s ON s.id = config_id
WHERE to_pos IS NULL
GROUP BY v.db, v.tbl
