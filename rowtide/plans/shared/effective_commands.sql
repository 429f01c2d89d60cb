-- uses: command_verdicts
SELECT seq, c.config_id, c.cmd, issued_at, status_before,
  CASE c.cmd WHEN 'start_ok' THEN 'RUNNING' WHEN 'start_fail' THEN 'ERROR' ELSE 'STOP' END AS status_after,
  CASE WHEN c.cmd = 'start_fail' THEN msg END AS msg
FROM run_commands c JOIN command_verdicts USING (seq)
WHERE verdict = 'OK'
