-- uses: handled
WITH deliveries AS (
  SELECT *, (
      SELECT CASE WHEN in_snapshot IS NOT TRUE THEN o.pos END FROM offset_commits o
      WHERE o.connector = h.connector ORDER BY commit_id DESC LIMIT 1
    ) AS resume_pos
  FROM handled h WHERE db IS NOT NULL AND tbl IS NOT NULL
), frontiers AS (
  SELECT db, CASE WHEN count(resume_pos) = count(*) THEN min(resume_pos) END AS frontier_pos
  FROM deliveries GROUP BY db
), distinct_events AS (
  SELECT min(record_id) AS record_id, db, tbl, pos, op FROM deliveries GROUP BY db, tbl, pos, record_key, value, op
)
SELECT *, coalesce(pos <= frontier_pos, false) AS published,
  CASE WHEN pos <= frontier_pos THEN row_number() OVER (PARTITION BY db ORDER BY pos, record_id) END AS event_no
FROM distinct_events JOIN frontiers USING (db)
