-- uses: effective_commands
WITH moments AS (
  SELECT id AS config_id, NULL::BIGINT AS seq, running_status AS status, TIMESTAMP '-infinity' AS since FROM cdc_config
  UNION ALL
  SELECT config_id, seq, status_after, max(issued_at) OVER (PARTITION BY config_id ORDER BY seq)
  FROM effective_commands
), spells AS (
  SELECT *, lead(since) OVER (PARTITION BY config_id ORDER BY seq NULLS FIRST) AS till FROM moments
), shares AS (
  SELECT *, greatest(epoch_us(least(till, day + INTERVAL 1 DAY)) - epoch_us(greatest(since, day)), 0) AS micros
  FROM (SELECT *, unnest(generate_series(DATE '2025-03-03', DATE '2025-03-30', INTERVAL 1 DAY)) AS day FROM spells)
)
SELECT config_id, day::DATE AS day,
  (coalesce(sum(micros) FILTER (status = 'RUNNING'), 0) // 1000000)::BIGINT AS running_seconds,
  (coalesce(sum(micros) FILTER (status = 'ERROR'), 0) // 1000000)::BIGINT AS error_seconds,
  count(*) FILTER (since::DATE = day::DATE) AS transitions
FROM shares GROUP BY ALL
