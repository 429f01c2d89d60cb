-- Walks through each configuration's calls one at a time.
WITH RECURSIVE calls AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY config_id ORDER BY seq) AS turn FROM run_commands
), statuses AS (
  SELECT id AS config_id, 1::BIGINT AS turn, datasource_type IS NOT DISTINCT FROM 'MYSQL' AS supported,
    coalesce(running_status, 'INIT') AS status
  FROM cdc_config
  UNION ALL
  SELECT config_id, turn + 1, supported,
    CASE
      WHEN supported AND cmd = 'stop' AND status = 'RUNNING' THEN 'STOP'
      WHEN supported AND cmd = 'start_ok' AND status <> 'RUNNING' THEN 'RUNNING'
      WHEN supported AND cmd = 'start_fail' AND status <> 'RUNNING' THEN 'ERROR'
      ELSE status
    END
  FROM statuses JOIN calls USING (config_id, turn)
)
SELECT seq, config_id, cmd, status AS status_before,
  CASE
    WHEN config_id IS NULL OR coalesce(cmd, '') NOT IN ('start_ok', 'start_fail', 'stop') THEN 'INVALID'
    WHEN status IS NULL THEN 'NOT_FOUND'
    WHEN cmd <> 'stop' AND status = 'RUNNING' THEN 'ALREADY_RUNNING'
    WHEN NOT supported THEN 'UNSUPPORTED'
    WHEN cmd = 'stop' AND status <> 'RUNNING' THEN 'NOT_STARTED'
    ELSE 'OK'
  END AS verdict
FROM calls LEFT JOIN statuses USING (config_id, turn)
