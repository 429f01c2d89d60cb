-- uses: effective_commands, route_events
WITH moves AS (
  SELECT *, max(issued_at) OVER (PARTITION BY config_id ORDER BY seq) AS since FROM effective_commands
), arrivals AS (
  SELECT config_id, record_id, received_at, running_status AS stored_status
  FROM route_events JOIN cdc_records USING (record_id) JOIN cdc_config ON id = config_id
  WHERE datasource_type = 'MYSQL'
), placed AS (
  SELECT a.config_id, record_id, received_at,
    coalesce(arg_max(status_after, seq) FILTER (since <= received_at), stored_status) = 'RUNNING' AS is_live,
    max(seq) FILTER (since <= received_at) AS last_seq,
    min(seq) FILTER (since > received_at AND cmd = 'start_ok') AS next_seq,
    min(since) FILTER (since > received_at AND cmd = 'start_ok') AS next_since
  FROM arrivals a LEFT JOIN moves USING (config_id)
  GROUP BY a.config_id, record_id, received_at, stored_status
)
SELECT config_id, record_id,
  CASE WHEN is_live THEN 'LIVE' WHEN next_seq IS NOT NULL THEN 'CAUGHT_UP' ELSE 'WAITING' END AS state,
  CASE WHEN is_live THEN received_at ELSE next_since END AS delivered_at,
  CASE WHEN is_live THEN last_seq ELSE next_seq END AS start_seq
FROM placed
