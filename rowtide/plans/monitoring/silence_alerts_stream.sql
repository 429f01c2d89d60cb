WITH gaps AS (
  SELECT connector, received_at AS silent_from,
    lead(received_at) OVER (PARTITION BY connector ORDER BY received_at) AS silent_until,
    epoch_us(coalesce(silent_until, max(received_at) OVER ())) - epoch_us(received_at) AS micros
  FROM cdc_records
)
SELECT connector, silent_from, silent_until, micros // 1000000 AS silent_seconds
FROM gaps WHERE micros > 86400000000
