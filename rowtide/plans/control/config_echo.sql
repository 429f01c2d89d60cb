SELECT id, name, datasource_type, hostname, port, db, tbl, username, '***' AS password
FROM cdc_config WHERE id IN (SELECT config_id FROM run_commands)
