-- uses: handled
-- One row per event, side and top-level field, addressed by JSON pointer.
SELECT record_id, side, field, json_type(image, pointer) AS kind, json_extract_string(image, pointer) AS text
FROM (
  SELECT *, '/' || replace(replace(field, '~', '~0'), '/', '~1') AS pointer
  FROM (
    SELECT record_id, 'before' AS side, before AS image, unnest(json_keys(before)) AS field FROM handled
    UNION ALL
    SELECT record_id, 'after', after, unnest(json_keys(after)) FROM handled
  )
)
