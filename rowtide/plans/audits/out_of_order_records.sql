SELECT record_id, connector, pos,
  max(pos) OVER (PARTITION BY connector ORDER BY record_id) AS high_pos,
  CASE WHEN record_id > min(record_id) OVER (PARTITION BY connector, topic, pos, record_key, value)
    THEN 'REPLAY' ELSE 'LATE' END AS kind
FROM cdc_records QUALIFY pos < high_pos
