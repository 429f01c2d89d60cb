-- uses: classified
SELECT record_id, connector, pos, faulty_field AS field,
  CASE WHEN json_exists(doc, '$.' || faulty_field) THEN 'wrong_type' ELSE 'absent' END AS problem, value
FROM classified WHERE outcome = 'ERROR'
