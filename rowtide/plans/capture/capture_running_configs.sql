-- uses: handled, run_status, connector_settings
SELECT c.id AS config_id, record_id, uid, op, ts_ms
FROM cdc_config c
JOIN run_status s USING (id)
JOIN connector_settings USING (id)
JOIN handled h ON h.db = c.db AND h.tbl = c.tbl
WHERE c.datasource_type = 'MYSQL' AND s.running_status = 'RUNNING'
