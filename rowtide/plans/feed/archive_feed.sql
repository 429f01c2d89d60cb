-- uses: classified
SELECT received_at::DATE AS day, outcome, count(*) AS records, count(DISTINCT connector) AS connectors,
  min(record_id) AS min_record_id, max(record_id) AS max_record_id,
  coalesce(sum(strlen(value)), 0)::BIGINT AS value_bytes
FROM classified GROUP BY ALL
