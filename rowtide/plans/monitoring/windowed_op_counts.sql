-- uses: handled
SELECT window_start, db, op,
  count(*) FILTER (received_at < window_start + INTERVAL 2 HOUR) AS on_time,
  count(*) FILTER (received_at >= window_start + INTERVAL 2 HOUR) AS late
FROM (SELECT *, date_trunc('hour', epoch_ms(ts_ms)) AS window_start FROM handled WHERE ts_ms IS NOT NULL)
GROUP BY ALL
