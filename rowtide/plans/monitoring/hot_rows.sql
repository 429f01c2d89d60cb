-- uses: handled
SELECT db, tbl, record_key, count(*) AS key_records, (sum(count(*)) OVER (PARTITION BY db, tbl))::BIGINT AS table_records
FROM handled
WHERE op IN ('c', 'u', 'd') AND db IS NOT NULL AND tbl IS NOT NULL AND record_key IS NOT NULL
GROUP BY db, tbl, record_key
QUALIFY table_records >= 50 AND key_records * 20 >= table_records
