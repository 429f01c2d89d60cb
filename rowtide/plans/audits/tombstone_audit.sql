-- uses: handled
WITH deletes AS (
  SELECT topic, record_key, pos, min(record_id) AS record_id FROM handled
  WHERE op = 'd' AND record_key IS NOT NULL GROUP BY ALL
), tombstones AS (
  SELECT topic, record_key, pos, min(record_id) AS record_id FROM cdc_records
  WHERE value IS NULL AND record_key IS NOT NULL GROUP BY ALL
)
SELECT *, 'NO_TOMBSTONE' AS problem FROM deletes ANTI JOIN tombstones USING (topic, record_key, pos)
UNION ALL
SELECT *, 'NO_DELETE' FROM tombstones ANTI JOIN deletes USING (topic, record_key, pos)
