SELECT record_id, topic, record_key, pos, value,
  CASE WHEN record_key IS NULL THEN 0 ELSE count(*) OVER same_key - 1 END AS superseded
FROM cdc_records
WINDOW same_key AS (PARTITION BY topic, record_key)
QUALIFY record_key IS NULL OR record_id = max(record_id) OVER same_key AND value IS NOT NULL
