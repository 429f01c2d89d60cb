WITH emptiness AS (
  SELECT 'customer' AS tbl, COLUMNS(*) IS NULL FROM customer
  UNION ALL BY NAME SELECT 'supplier' AS tbl, COLUMNS(*) IS NULL FROM supplier
  UNION ALL BY NAME SELECT 'part' AS tbl, COLUMNS(*) IS NULL FROM part
  UNION ALL BY NAME SELECT 'orders' AS tbl, COLUMNS(*) IS NULL FROM orders
  UNION ALL BY NAME SELECT 'lineitem' AS tbl, COLUMNS(*) IS NULL FROM lineitem
  UNION ALL BY NAME SELECT 'events' AS tbl, COLUMNS(*) IS NULL FROM events
)
SELECT tbl, column_name, count(*) AS envelopes, count(*) FILTER (is_null) AS nulls
FROM (UNPIVOT emptiness ON COLUMNS(* EXCLUDE (tbl)) INTO NAME column_name VALUE is_null)
GROUP BY ALL
