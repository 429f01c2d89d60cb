SELECT c.id, 'name' AS kind, min(e.id) AS first_id, count(*) AS earlier
FROM cdc_config c JOIN cdc_config e USING (name) WHERE e.id < c.id GROUP BY c.id
UNION ALL
SELECT c.id, 'location', min(e.id), count(*)
FROM cdc_config c JOIN cdc_config e USING (hostname, port, db, tbl) WHERE e.id < c.id GROUP BY c.id
