-- uses: mirror_all_tables
SELECT db, regexp_replace(tbl, '_[0-9]+$', '') AS logical_tbl, record_key, tbl AS shard,
  count(*) OVER (PARTITION BY db, logical_tbl, record_key) AS shards, record_id, pos, row_json
FROM mirror_all_tables WHERE regexp_matches(tbl, '_[0-9]+$')
QUALIFY row_number() OVER (PARTITION BY db, logical_tbl, record_key ORDER BY pos DESC, record_id DESC) = 1
