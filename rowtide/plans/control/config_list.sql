-- uses: run_status
SELECT c.* EXCLUDE (deleted_at) REPLACE ('***' AS password, s.running_status AS running_status, s.msg AS msg)
FROM cdc_config c JOIN run_status s USING (id)
