-- uses: effective_commands, connector_settings
WITH running AS (
  SELECT restart_id, stopped_at, id AS config_id, uid, (
      SELECT CASE WHEN in_snapshot IS NOT TRUE THEN pos END FROM offset_commits
      WHERE connector = uid AND committed_at <= stopped_at ORDER BY commit_id DESC LIMIT 1
    ) AS resume_pos
  FROM (SELECT *, unnest((SELECT list(s) FROM service_restarts s), recursive := true) FROM cdc_config)
  JOIN connector_settings USING (id)
  WHERE datasource_type = 'MYSQL' AND 'RUNNING' = coalesce(
    (SELECT arg_max(status_after, seq) FROM effective_commands e WHERE e.config_id = id AND issued_at <= stopped_at),
    running_status
  )
)
SELECT restart_id, config_id, uid, resume_pos, count(record_id) AS replayed
FROM running
LEFT JOIN cdc_records ON connector = uid AND received_at <= stopped_at AND coalesce(pos > resume_pos, true)
GROUP BY ALL
