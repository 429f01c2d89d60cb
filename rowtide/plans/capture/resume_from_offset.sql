WITH stored AS (
  SELECT connector, pos AS resume_pos FROM offset_commits
  QUALIFY commit_id = max(commit_id) OVER (PARTITION BY connector) AND in_snapshot IS NOT TRUE
)
SELECT record_id, connector, pos, CASE WHEN resume_pos IS NULL THEN 'FULL' ELSE 'RESUME' END AS mode, resume_pos
FROM cdc_records LEFT JOIN stored USING (connector)
WHERE resume_pos IS NULL OR pos > resume_pos
