-- Raw records with their value as JSON, or null where it is not JSON.
SELECT *, CASE WHEN json_valid(value) THEN value END::JSON AS doc
FROM cdc_records
