SELECT id,
  CASE WHEN update_id IS NULL THEN c.running_status ELSE u.running_status END AS running_status,
  CASE WHEN update_id IS NULL THEN c.msg ELSE u.msg END AS msg,
  CASE WHEN update_id IS NULL THEN c.updated_at ELSE reported_at END AS updated_at,
  count(DISTINCT update_id) OVER (PARTITION BY id) AS updates
FROM cdc_config c
LEFT JOIN status_updates u ON config_id = id AND u.running_status IN ('INIT', 'RUNNING', 'STOP', 'SUCCESS', 'ERROR')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_id DESC) = 1
