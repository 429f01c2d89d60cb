SELECT id AS config_id, db, trim(unnest(string_split(db || '.' || tbl, ',')), ' ') AS entry
FROM cdc_config
