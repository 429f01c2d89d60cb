SELECT min(record_id) AS record_id, connector, pos, record_key, count(*) AS deliveries
FROM cdc_records GROUP BY connector, topic, pos, record_key, value
