-- Strictly accepted app-usage messages: one JSON object with keys userId
-- (integer or null), day (string or null) and data (null, or an array of
-- objects whose package is a string or null and activetime an integer or null).
WITH m AS (
    SELECT msg_offset, value, json_valid(value) AND json_type(value) = 'OBJECT' AS is_obj
    FROM usage_messages
), ok AS (
    SELECT msg_offset, value FROM m
    WHERE is_obj
      AND list_has_all(json_keys(value), ['userId', 'day', 'data'])
      AND (json_type(value, '$.userId') IN ('NULL', 'BIGINT')
           OR (json_type(value, '$.userId') = 'UBIGINT' AND TRY_CAST(json_extract_string(value, '$.userId') AS BIGINT) IS NOT NULL))
      AND json_type(value, '$.day') IN ('NULL', 'VARCHAR')
      AND (json_type(value, '$.data') = 'NULL'
           OR (json_type(value, '$.data') = 'ARRAY'
               AND coalesce(list_bool_and(list_transform(json_extract(value, '$.data[*]'),
                       lambda e: json_type(e) = 'OBJECT'
                            AND coalesce(json_type(e, '$.package'), 'NULL') IN ('NULL', 'VARCHAR')
                            AND (coalesce(json_type(e, '$.activetime'), 'NULL') IN ('NULL', 'BIGINT')
                                 OR (json_type(e, '$.activetime') = 'UBIGINT'
                                     AND TRY_CAST(json_extract_string(e, '$.activetime') AS BIGINT) IS NOT NULL)))), true)))
)
SELECT msg_offset, r.userId, r.day, r.data
FROM (SELECT msg_offset, json_transform(value, '{"userId": "BIGINT", "day": "VARCHAR", "data": [{"package": "VARCHAR", "activetime": "BIGINT"}]}') AS r FROM ok)
