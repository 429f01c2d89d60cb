-- uses: effective_commands, connector_settings
WITH statuses AS (
  SELECT record_id, connector, received_at, id, coalesce(arg_max(status_after, seq), running_status) AS status
  FROM cdc_records
  LEFT JOIN (cdc_config JOIN connector_settings USING (id)) ON uid = connector
  LEFT JOIN effective_commands ON config_id = id AND issued_at <= received_at
  GROUP BY record_id, connector, received_at, id, running_status
)
SELECT record_id, connector, received_at, CASE WHEN count(id) = 0 THEN 'NO_CONFIG' ELSE 'NOT_RUNNING' END AS reason
FROM statuses GROUP BY record_id, connector, received_at HAVING count(*) FILTER (status = 'RUNNING') = 0
