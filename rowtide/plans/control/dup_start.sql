-- uses: connector_settings
WITH configs AS (
  SELECT id AS config_id, uid, bool_or(running_status = 'RUNNING') OVER (PARTITION BY uid) AS live_at_outset
  FROM cdc_config JOIN connector_settings USING (id) WHERE datasource_type = 'MYSQL'
), calls AS (
  SELECT *, count(*) FILTER (cmd = 'stop') OVER (PARTITION BY uid ORDER BY seq) AS stops
  FROM run_commands JOIN configs USING (config_id)
), stretches AS (
  SELECT *, stops = 0 AND live_at_outset IS TRUE AS always_live,
    min(seq) FILTER (cmd = 'start_ok') OVER (PARTITION BY uid, stops) AS first_start
  FROM calls
)
SELECT seq, config_id, uid, CASE WHEN NOT always_live THEN first_start END AS live_since_seq
FROM stretches WHERE cmd IN ('start_ok', 'start_fail') AND (always_live OR first_start < seq)
