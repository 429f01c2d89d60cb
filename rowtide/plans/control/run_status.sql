-- uses: effective_commands
SELECT id, coalesce(e.status_after, c.running_status, 'INIT') AS running_status,
  CASE WHEN e.seq IS NULL THEN c.msg ELSE e.msg END AS msg,
  count(e.seq) OVER (PARTITION BY id) AS effective, e.seq AS last_seq
FROM cdc_config c LEFT JOIN effective_commands e ON e.config_id = c.id
QUALIFY row_number() OVER (PARTITION BY id ORDER BY e.seq DESC) = 1
