-- uses: run_status, connector_settings
SELECT id AS config_id, uid, hostname, port, db, (
    SELECT CASE WHEN in_snapshot IS NOT TRUE THEN pos END FROM offset_commits
    WHERE connector = uid ORDER BY commit_id DESC LIMIT 1
  ) AS resume_pos
FROM cdc_config JOIN connector_settings USING (id) JOIN run_status s USING (id)
WHERE datasource_type = 'MYSQL' AND s.running_status = 'RUNNING'
