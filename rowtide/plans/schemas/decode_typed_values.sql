-- uses: versioned_images, image_fields, declared_columns
WITH cells AS (
  SELECT v.record_id, name, type_name, coalesce(scale, 0) AS scale,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN text::HUGEINT END AS number,
    CASE
      WHEN type_name = 'DECIMAL' AND kind = 'VARCHAR' AND length(text) % 4 = 0
        AND regexp_full_match(text, '[A-Za-z0-9+/]+={0,2}')
      THEN list_transform(regexp_extract_all(hex(from_base64(text)), '..'), lambda pair: ('0x' || pair)::INT::HUGEINT)
    END AS bytes
  FROM versioned_images v
  JOIN declared_columns USING (history_id)
  JOIN image_fields f ON f.record_id = v.record_id AND side = 'after' AND field = name AND kind <> 'NULL'
  WHERE type_name IN ('DECIMAL', 'DATE', 'DATETIME')
), decoded AS (
  SELECT record_id, name, type_name,
    list_reduce(
      list_prepend(CASE WHEN bytes[1] > 127 THEN -1 WHEN bytes[1] >= 0 THEN 0 END, bytes),
      lambda total, byte: total * 256 + byte
    ) * 1000000 AS millionths,
    ('1' || repeat('0', scale))::HUGEINT AS divisor,
    CASE WHEN millionths % divisor = 0 THEN (millionths // divisor)::DECIMAL(38, 0) * 0.000001 END AS decimal_value,
    CASE WHEN type_name = 'DATE' AND number BETWEEN -719162 AND 2932896
      THEN DATE '1970-01-01' + number::INT END AS date_value,
    CASE WHEN type_name = 'DATETIME' AND number - 28800000 BETWEEN -62135596800000 AND 253402300799999
      THEN epoch_ms(number::BIGINT) - INTERVAL 8 HOUR END AS utc_value
  FROM cells
)
SELECT record_id, name AS column_name, type_name,
  decimal_value IS NOT NULL OR date_value IS NOT NULL OR utc_value IS NOT NULL AS ok,
  decimal_value, date_value, utc_value
FROM decoded
