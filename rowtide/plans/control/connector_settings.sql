SELECT id, CASE WHEN datasource_type = 'MYSQL' THEN 'MYSQL' ELSE 'UNSUPPORTED' END AS handler,
  'mysql_cdc_connector_' || label || '.' || full_name AS uid,
  'mysql_cdc_' || label || '.' || full_name AS topic_prefix,
  'debezium-offsets-' || uid AS offset_topic,
  full_name AS table_include_list
FROM (
  SELECT *, coalesce(name, 'null') AS label, coalesce(db, 'null') || '.' || coalesce(tbl, 'null') AS full_name
  FROM cdc_config
)
