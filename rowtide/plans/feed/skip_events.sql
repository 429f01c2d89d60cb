-- uses: classified
SELECT connector,
  CASE
    WHEN value IS NULL THEN 'TOMBSTONE'
    WHEN outcome = 'SKIP_NON_STRUCT' THEN 'NOT_OBJECT'
    WHEN op IS NULL THEN 'NULL_OP'
    ELSE 'NULL_SOURCE'
  END AS reason,
  outcome, count(*) AS records, min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM classified WHERE outcome LIKE 'SKIP%' GROUP BY ALL
