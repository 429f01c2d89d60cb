-- uses: handled
SELECT record_id, topic, topic_partition, ts_ms, db, tbl,
  CASE op
    WHEN 'c' THEN '新增（CREATE）'
    WHEN 'u' THEN '更新（UPDATE）'
    WHEN 'd' THEN '删除（DELETE）'
    WHEN 'r' THEN '快照（SNAPSHOT）'
    ELSE '未知操作（UNKNOWN）：' || op
  END AS op_desc,
  before IS NOT NULL AS has_before, after IS NOT NULL AS has_after,
  before::VARCHAR AS before_json, after::VARCHAR AS after_json
FROM handled
