SELECT request_id, field,
  CASE
    WHEN text IS NULL THEN 'missing'
    WHEN field <> 'datasource_type' THEN CASE WHEN regexp_full_match(text, '[\x00-\x20]*') THEN 'blank' END
    WHEN text NOT IN ('MYSQL', 'ORACLE', 'POSTGRESQL', 'CLICKHOUSE', 'KAFKA', 'MONGODB', 'HBASE', 'DORIS')
      THEN 'unknown'
  END AS problem
FROM config_requests
UNPIVOT INCLUDE NULLS (text FOR field IN (name, datasource_type, hostname, port, db, tbl, username, password))
WHERE problem IS NOT NULL
