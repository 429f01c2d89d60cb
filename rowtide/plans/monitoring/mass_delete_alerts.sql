-- uses: handled
SELECT db, tbl, time_bucket(INTERVAL 5 MINUTE, epoch_ms(ts_ms)) - to_minutes(earlier) AS window_start,
  count(DISTINCT (pos, record_key)) FILTER (op = 'd') AS deletes,
  count(DISTINCT pos) FILTER (op = 't') AS truncates
FROM (SELECT *, unnest([0, 5]) AS earlier FROM handled)
WHERE db IS NOT NULL AND tbl IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY ALL HAVING deletes >= 10 OR truncates > 0
