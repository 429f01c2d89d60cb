WITH reports AS (
  SELECT true AS from_call, config_id, msg FROM run_commands WHERE cmd = 'start_fail'
  UNION ALL
  SELECT false, config_id, msg FROM (SELECT DISTINCT * FROM status_updates WHERE running_status = 'ERROR')
)
SELECT
  coalesce(nullif(
    msg.split_part(chr(10), 1).regexp_replace('''.*?''', '?', 'g').regexp_replace('[0-9]+', '#', 'g')
      .regexp_replace(' +', ' ', 'g').trim(' '),
    ''
  ), '(none)') AS cause,
  count(*) FILTER (from_call) AS failed_starts, count(*) FILTER (NOT from_call) AS worker_errors,
  count(DISTINCT config_id) AS configs
FROM reports GROUP BY ALL
