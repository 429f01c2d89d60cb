-- uses: effective_commands
WITH numbered AS (
  SELECT *, count(*) FILTER (cmd <> 'start_fail') OVER calls AS episode, lead(issued_at) OVER calls AS next_at
  FROM effective_commands WINDOW calls AS (PARTITION BY config_id ORDER BY seq)
)
SELECT config_id, min(seq) AS first_seq, first(issued_at ORDER BY seq) AS began_at, count(*) AS failures,
  last(msg ORDER BY seq) AS last_msg, last(next_at ORDER BY seq) AS recovered_at,
  CASE WHEN recovered_at < began_at THEN 0
    ELSE (epoch_us(recovered_at) - epoch_us(began_at)) // 1000000 END AS repair_seconds
FROM numbered WHERE cmd = 'start_fail' GROUP BY config_id, episode
