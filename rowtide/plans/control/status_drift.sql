-- uses: run_status
WITH reports AS (
  SELECT DISTINCT * FROM status_updates WHERE running_status IN ('INIT', 'RUNNING', 'STOP', 'SUCCESS', 'ERROR')
  QUALIFY update_id = max(update_id) OVER (PARTITION BY config_id)
)
SELECT id AS config_id, s.running_status AS expected, r.running_status AS reported, update_id, r.msg,
  coalesce(reported_at < issued_at, false) AS report_is_older
FROM run_status s JOIN reports r ON r.config_id = id LEFT JOIN run_commands ON seq = last_seq
WHERE s.running_status <> r.running_status
