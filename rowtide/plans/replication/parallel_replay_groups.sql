-- uses: transaction_rows
-- Spreads the smallest id through transactions and rows, one link at a time.
WITH RECURSIVE days AS (
  SELECT gtid, timezone('Asia/Shanghai', timezone('UTC', epoch_ms(min(ts_ms))))::DATE AS day
  FROM transaction_rows GROUP BY gtid
), touches AS MATERIALIZED (
  SELECT DISTINCT gtid, dense_rank() OVER (ORDER BY day, kind, row_key) AS row_no
  FROM transaction_rows JOIN days USING (gtid)
), reached (gtid, smallest) USING KEY (gtid) AS (
  SELECT gtid, gtid FROM days
  UNION
  SELECT t.gtid, min(offered)
  FROM (SELECT row_no, min(smallest) AS offered FROM reached JOIN touches USING (gtid) GROUP BY row_no)
  JOIN touches t USING (row_no)
  JOIN recurring.reached known ON known.gtid = t.gtid AND offered < known.smallest
  GROUP BY t.gtid
)
SELECT gtid, day, smallest AS group_gtid, count(*) OVER (PARTITION BY smallest) AS group_size
FROM days JOIN reached USING (gtid)
