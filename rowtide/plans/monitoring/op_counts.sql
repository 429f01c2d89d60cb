-- uses: handled
SELECT db, tbl, op, count(*) AS records, count(DISTINCT (pos, record_key)) AS changes,
  min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM handled GROUP BY ALL
