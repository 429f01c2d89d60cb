-- uses: active_positions
SELECT hostname, port, db, count(*) OVER same_log AS captures,
  resume_pos AS purge_through_pos, config_id AS held_by
FROM active_positions
WINDOW same_log AS (PARTITION BY hostname, port, db)
QUALIFY row_number() OVER (same_log ORDER BY resume_pos NULLS FIRST, config_id) = 1
