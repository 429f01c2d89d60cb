-- uses: account_log
WITH turning_points AS (
  SELECT *, CASE WHEN op <> 'd' THEN (after.tier, after.credit_limit) END AS content
  FROM account_log
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY account_no ORDER BY pos)
)
SELECT account_no, pos AS from_pos, lead(pos) OVER (PARTITION BY account_no ORDER BY pos) AS to_pos,
  after.tier, after.credit_limit
FROM turning_points QUALIFY op <> 'd'
