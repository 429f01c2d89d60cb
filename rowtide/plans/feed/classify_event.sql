-- uses: classified
SELECT record_id, outcome FROM classified
