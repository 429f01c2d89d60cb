-- uses: classified, run_status, connector_settings, resume_from_offset
SELECT id AS config_id, running_status, count(record_id) AS records, count(*) FILTER (outcome = 'ERROR') AS errors,
  count(due.mode) AS backlog, max(received_at) AS last_received_at,
  CASE
    WHEN running_status = 'ERROR' THEN 'FAILED'
    WHEN running_status <> 'RUNNING' THEN 'OFF'
    WHEN records = 0 OR last_received_at + INTERVAL 24 HOUR < (SELECT max(received_at) FROM cdc_records) THEN 'SILENT'
    WHEN backlog > 0 THEN 'BEHIND'
    ELSE 'OK'
  END AS health
FROM run_status
JOIN connector_settings USING (id)
LEFT JOIN classified ON connector = uid
LEFT JOIN resume_from_offset due USING (record_id)
GROUP BY id, running_status
